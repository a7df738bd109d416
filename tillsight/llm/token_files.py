"""Write the token ids of a corpus to binary files, each id in as few bits as the vocabulary needs.

A trainer reads the files without Spark, for example with ``numpy.memmap`` and
``TokenFile``.  Layout of a file; numbers are little-endian 64-bit integers:

* ``HEADER_BYTES`` bytes of text: ``TOKENIDS 1``, then the bits of an id, the number of
  the file's part, its number within the part, its documents, how many of these have
  no doc_id (they come first), and its ids, padded with spaces;
* the doc_ids;
* one block offset for each document: where its ids begin, in bytes after the offsets;
* the number of ids in each block;
* the blocks: id after id, lowest bit first, each block beginning with a whole byte;
* a line feed.

Ordered by part and number, the files hold the documents by ascending doc_id.  They
are written by Spark's own text writer, a file for each row, so they can lie in any
store that Spark reaches, and a lost or repeated task leaves no half-written file.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillsight.llm.common import slices, small_enough, written
from tillsight.llm.tokens import ChunkTokenizer

HEADER_BYTES = 160
HEADER_FIELDS = ("bits", "part", "number", "documents", "nameless", "ids")
FILE_BYTES = 16 << 20

DOCUMENTS = "part long, number long, place long, doc_id long, n_tokens long, ids binary"


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Unsigned 32-bit ``ids`` in ``bits`` bits each, lowest bit first, padded to a whole byte."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    single = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, count=bits, bitorder="little")
    return np.packbits(single, bitorder="little").tobytes()


def unpack(packed: np.ndarray, bits: int, first: int, count: int) -> np.ndarray:
    """``count`` ids from the ``first`` on, out of the bytes of a block; only their bytes are read."""
    if bits in (8, 16, 32):
        width = bits // 8
        return packed[first * width : (first + count) * width].view(f"<u{width}").astype("<u4")
    begin, skip = divmod(first * bits, 8)
    single = np.unpackbits(packed[begin : (first * bits + count * bits + 7) // 8], bitorder="little")
    wide = np.zeros((count, 32), np.uint8)
    wide[:, :bits] = single[skip : skip + count * bits].reshape(count, bits)
    return np.packbits(wide, axis=1, bitorder="little").view("<u4").ravel()


class TokenFile:
    """The documents of one file, from its bytes (a ``numpy.memmap`` will do)."""

    def __init__(self, content: np.ndarray):
        fields = bytes(content[:HEADER_BYTES]).decode().split()[2:]
        self.bits, self.part, self.number, documents, self.nameless, self.n_ids = map(int, fields)
        tables = content[HEADER_BYTES : HEADER_BYTES + 24 * documents].view("<i8").reshape(3, documents)
        self.doc_ids, self.offsets, self.counts = tables
        self.blocks = content[HEADER_BYTES + 24 * documents :]

    def ids(self, document: int, first: int = 0, count: int | None = None) -> np.ndarray:
        """Token ids of the file's n-th document, all or ``count`` of them from the ``first`` on."""
        left = int(self.counts[document]) - first
        return unpack(self.blocks[self.offsets[document] :], self.bits, first, left if count is None else min(left, count))


def _file(bits: int, part: int, number: int, doc_ids: list, counts: list[int], blocks: list[bytes]) -> bytes:
    """The bytes of one file but for the line feed."""
    header = f"TOKENIDS 1 {bits} {part} {number} {len(doc_ids)} {doc_ids.count(None)} {sum(counts)}"
    sizes = np.array([len(b) for b in blocks], "<i8")
    tables = np.stack([np.array([i or 0 for i in doc_ids], "<i8"), np.cumsum(sizes) - sizes, np.array(counts, "<i8")])
    return b"".join([header.ljust(HEADER_BYTES).encode(), tables.astype("<i8").tobytes(), *blocks])


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int, file_bytes: int = FILE_BYTES) -> None:
    """Encode ``docs`` (doc_id, text) into files in the new ``folder``, each text closed by ``end_id``.

    A file ends once its blocks reach ``file_bytes``.  Null and empty texts are an end id
    only.  Rows without a doc_id come first; repeated rows are all written, rows with
    the same doc_id one after another.  Other columns are ignored.  An empty table
    gives no files.
    """
    bits = max(end_id, Tokenizer.from_file(tokenizer_file).get_vocab_size() - 1).bit_length()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part, number = ChunkTokenizer(tokenizer_file), TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<u4")
        doc_ids, counts, blocks, size = [], [], [], 0
        row = lambda: pa.RecordBatch.from_arrays([pa.array([_file(bits, part, number, doc_ids, counts, blocks)], pa.binary())], ["content"])
        for batch in slices(batches):
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(np.frombuffer(tokenizer.encode(text.as_py() or ""), "<u4"), end)
                doc_ids.append(doc_id)
                counts.append(len(ids))
                blocks.append(pack(ids, bits))
                size += len(blocks[-1])
                if size >= file_bytes:
                    yield row()
                    doc_ids, counts, blocks, size, number = [], [], [], 0, number + 1
        if doc_ids:
            yield row()

    # The second key lets Spark cut between rows of the same doc_id, however many there are.
    ordered = docs.select(F.col("doc_id").cast("long"), "text").orderBy(F.asc_nulls_first("doc_id"), F.xxhash64("text"))
    files = ordered.mapInArrow(run, "content binary")
    files.select(F.col("content").cast("string")).write.option("maxRecordsPerFile", 1).text(folder)


def file_list(spark: SparkSession, folder: str) -> DataFrame:
    """One row per file: its header fields and ``first``, the number of ids in all files before it."""
    content = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    fields = F.split(F.substring("content", 1, HEADER_BYTES).cast("string"), " ")
    heads = content.select("path", *[fields[i].cast("long").alias(name) for i, name in enumerate(HEADER_FIELDS, 2)])
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each file, never large beside the files themselves.
    return heads.withColumn("first", F.coalesce(F.sum("ids").over(before), F.lit(0)))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the files in ``folder``: ``doc_id, start, n_tokens, ids``.

    ``start`` counts the ids of all documents before it, ``ids`` are little-endian
    unsigned 32-bit numbers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                file = TokenFile(np.frombuffer(content.as_buffer(), np.uint8))
                starts = np.cumsum(file.counts) - file.counts
                for a in range(0, len(starts), 1000):
                    few = range(a, min(a + 1000, len(starts)))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(few), n)) for n in (file.part, file.number)]
                        + [pa.array(starts[a : a + 1000]), pa.array(file.doc_ids[a : a + 1000], mask=np.array(few) < file.nameless),
                           pa.array(file.counts[a : a + 1000]), pa.array([file.ids(d).tobytes() for d in few], pa.binary())],
                        ["part", "number", "place", "doc_id", "n_tokens", "ids"],
                    )

    files = small_enough(written(file_list(spark, folder).select("part", "number", "first"), "file-list"))
    content = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("content")
    return content.mapInArrow(run, DOCUMENTS).join(files, ["part", "number"]).select(
        "doc_id", (F.col("first") + F.col("place")).alias("start"), "n_tokens", "ids"
    )
