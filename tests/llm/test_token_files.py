"""Binary token files: exact round trips, random access and the order of documents."""

import glob
import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.test_corpus_operators import odd_rows, tokenizer_file
from tillsight.llm import token_files


@pytest.mark.parametrize("bits", [1, 5, 8, 13, 16, 17, 31, 32])
def test_ids_of_any_width_come_back(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 1001, dtype=np.uint64).astype("<u4")
    packed = np.frombuffer(token_files.pack(ids, bits), np.uint8)
    assert len(packed) == -(-1001 * bits // 8)
    for first, count in [(0, 1001), (0, 0), (1000, 1), (3, 700)]:
        assert token_files.unpack(packed, bits, first, count).tolist() == ids[first : first + count].tolist()


@pytest.mark.parametrize("file_bytes", [100, 1 << 20])
def test_documents_come_back_in_order(spark, tmp_path, tokenizer_file, file_bytes):
    folder, rows = str(tmp_path / "files"), odd_rows()
    docs = spark.createDataFrame([(r[0], r[1], 1, 2) for r in rows], "doc_id long, text string, part int, ids int")
    token_files.write_token_files(docs.repartition(3), tokenizer_file, folder, end_id=2, file_bytes=file_bytes)
    encode = Tokenizer.from_file(tokenizer_file).encode
    wanted = [(r[0], np.array(encode(r[1] or "", add_special_tokens=False).ids + [2], "<u4").tobytes()) for r in rows]

    found = token_files.read_token_files(spark, folder).orderBy("start").collect()
    order = [-1 if r.doc_id is None else r.doc_id for r in found]
    assert order == sorted(order)
    assert sorted((str(r.doc_id), bytes(r.ids)) for r in found) == sorted((str(i), ids) for i, ids in wanted)
    place = 0
    for r in found:
        assert (r.start, r.n_tokens) == (place, len(r.ids) // 4)
        place += r.n_tokens

    files = [token_files.TokenFile(np.memmap(path, np.uint8, "r")) for path in glob.glob(os.path.join(folder, "part-*"))]
    assert len(files) > 1 or file_bytes > 100
    by_start = {r.start: bytes(r.ids) for r in found}
    first = 0
    for file in sorted(files, key=lambda f: (f.part, f.number)):
        for d in range(len(file.counts)):
            ids = np.frombuffer(by_start[first], "<u4")
            assert file.ids(d, len(ids) // 2, 3).tolist() == ids[len(ids) // 2 :][:3].tolist()
            first += len(ids)


def test_an_empty_table_gives_no_documents(spark, tmp_path, tokenizer_file):
    folder = str(tmp_path / "files")
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_token_files(docs, tokenizer_file, folder, end_id=2)
    assert token_files.read_token_files(spark, folder).count() == 0
