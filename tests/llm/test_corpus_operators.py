"""Corpus operators against brute-force versions and exact round trips, on rows made up here."""

import hashlib
import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from tillsight.llm import (
    decontamination,
    embeddings,
    lines,
    packing,
    personal_data,
    quality,
    repeats,
    sharding,
    simhash,
    toxicity,
)
from tillsight.llm.common import slices
from tillsight.llm.components import connected_components, merge_labels
from tillsight.llm.suffixes import permuted_common_prefixes, suffix_array

DOCS = "doc_id bigint, text string, source string, component_id string, shard string"


def sentence(seed: int, words: int) -> str:
    """Made-up words that depend on the seed alone."""
    draw = np.random.default_rng(seed)
    parts = ["ra", "to", "mi", "sel", "ven", "kor", "é", "lun", "dap", "qui"]
    return " ".join("".join(draw.choice(parts, draw.integers(1, 5))) for _ in range(words))


def odd_rows() -> list[tuple]:
    """Nulls, empty and long texts, copies, near copies and repeated rows, with clashing columns."""
    base = sentence(1, 400)
    texts = [
        base, base, base.replace("ra", "RA", 1), base + " end", None, "", "   ", "one", "a\n\nb\na",
        sentence(2, 60), sentence(3, 60), sentence(2, 60) + "\n" + sentence(4, 80), "ab " * 400, sentence(5, 60_000),
        "Write to jo@ex-ample.org, 10.0.0.256 or 10.0.0.255; +1 (555) 010-9999", "0\t1\x0b2 3 é",
        "one<|endoftext|>two <|endoftext|> 漢字 😀", "0" * 5000 + ".1.1.1",
    ]
    rows = [(i * 3, text, "big" if i % 3 else None, "x", None) for i, text in enumerate(texts)]
    return rows + [rows[9], (None, base, "big", None, "y"), (None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(odd_rows(), DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_shards_hold_every_source_in_proportion(spark, docs, empty):
    many = spark.range(1000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "hot").otherwise(F.concat(F.lit("s"), F.col("id") % 7)).alias("source"))
    rows = sharding.assign_shards(many, 8).collect()
    for shard in range(8):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(125))
        assert abs(sum(r.source == "hot" for r in rows if r.shard == shard) - 334 / 8) < 2
    assert sorted(rows) == sorted(sharding.assign_shards(many.repartition(5), 8).collect())
    few = sharding.assign_shards(docs, 50)
    assert few.count() == docs.count() and few.columns == ["doc_id", "text", "source", "component_id", "shard", "slot"]
    assert sharding.assign_shards(empty, 4).count() == 0


def test_packing_is_an_exact_round_trip(docs, empty, tokenizer_file):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    wanted = sorted(np.array(tokenizer.encode(r[1] or "", add_special_tokens=False).ids + [0], "<u4").tobytes() for r in odd_rows())
    pieces = packing.pack(docs, tokenizer_file, window=64)
    rows = sorted(pieces.collect(), key=lambda r: (r.sequence_id, r.offset))
    stream, texts, current = b"", [], b""
    for row in rows:
        assert row.sequence_id * 64 + row.offset == len(stream) // 4 and row.start == len(current) // 4
        assert len(row.ids) == 4 * row.length and row.offset + row.length <= 64
        stream, current = stream + row.ids, current + row.ids
        if len(current) == 4 * row.doc_tokens:
            texts, current = [*texts, current], b""
    assert sorted(texts) == wanted
    whole = packing.sequences(pieces).orderBy("sequence_id").collect()
    assert b"".join(bytes(r.ids) for r in whole) == stream
    assert packing.pack(empty, tokenizer_file).count() == 0


def test_benchmark_words_against_comparing_every_window(spark, docs, empty):
    text = odd_rows()[9][1]
    items = [(1, text), (2, "One"), (3, None), (4, " ".join(text.split()[20:32]).upper().replace("É", "é")), (None, "nowhere to be seen")]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    words = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {}
    for item, t in items:
        w = words(t)
        for k in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[k : k + 10]), set()).add("" if item is None else str(item))

    def brute(t):
        w, hit, names = words(t), set(), set()
        for size in {len(p) for p in windows}:
            for k in range(len(w) - size + 1):
                if found := windows.get(tuple(w[k : k + size])):
                    hit.update(range(k, k + size))
                    names |= found
        return len(w), len(hit), sorted(names)

    found = decontamination.benchmark_overlap(docs, benchmark).collect()
    expected = sorted((str(r[0]), *brute(r[1])) for r in odd_rows())
    assert sorted((str(r.doc_id), r.n_words, r.n_hit, r.item_ids) for r in found) == expected
    assert all(sum(s.end_word - s.first_word for s in r.spans) == r.n_hit for r in found)
    assert decontamination.benchmark_overlap(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0
    assert decontamination.benchmark_overlap(empty, benchmark).count() == 0


def test_benchmark_in_several_blocks_gives_the_same(monkeypatch, spark):
    texts = [(i, sentence(i, 50)) for i in range(12)]
    texts += [(None, texts[1][1]), (None, texts[4][1]), (3, texts[7][1]), (None, None)]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(i, texts[i][1][:150]) for i in (1, 4, 4, 7)], "item_id int, text string")
    whole = sorted(decontamination.benchmark_overlap(docs, benchmark).collect(), key=str)
    assert len(whole) == len(texts)
    monkeypatch.setattr(decontamination, "ITEM_BYTES", 1)
    assert sorted(decontamination.benchmark_overlap(docs, benchmark).collect(), key=str) == whole
    assert sum(r.n_hit > 0 for r in whole) == 6


def plain_simhash(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_simhash_groups_against_all_pairs(docs, empty):
    found = simhash.near_duplicates(docs).collect()
    rows = [r for r in odd_rows() if r[0] != 39]  # the long text is left to the other side of the comparison
    values = {r[0]: plain_simhash(r[1]) for r in rows if r[0] is not None}
    got = {r.doc_id: r for r in found if r.doc_id is not None}
    assert len(found) == len(odd_rows())
    assert all(got[i].fingerprint % (1 << 64) == v for i, v in values.items())
    values[39] = got[39].fingerprint % (1 << 64)
    group = {i: i for i in values}
    for _ in values:
        group = {i: min(group[j] for j in values if (values[i] ^ values[j]).bit_count() <= 4) for i in values}
    assert {i: r.component_id for i, r in got.items()} == group
    assert simhash.near_duplicates(empty).count() == 0


def test_close_pairs_connect_random_fingerprints_like_all_pairs(spark):
    draw = np.random.default_rng(7)
    values = draw.integers(0, 1 << 63, 300, np.uint64)
    for _ in range(3):  # chains of near copies
        flips = np.bitwise_or.reduce(np.uint64(1) << draw.integers(0, 64, (len(values), 3), np.uint64), axis=1)
        values = np.unique(np.r_[values, values ^ flips])
    a, b = np.nonzero(np.bitwise_count(values[:, None] ^ values[None]) <= 4)
    expected = merge_labels(np.arange(len(values)), a, b)
    df = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint bigint")
    edges = simhash.close_pairs(df, 4).collect()
    place = {int(v): i for i, v in enumerate(values.view(np.int64))}
    ends = np.array([[place[e.a], place[e.b]] for e in edges])
    assert (merge_labels(np.arange(len(values)), *ends.T) == expected).all()


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(5, 5), (None, 3)]
    rows = connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    roots = {r.node: r.root for r in rows}
    assert len({roots[i] for i in range(100, 161)}) == 1 and len({roots[i] for i in (7, *range(200, 260))}) == 1
    assert roots[100] != roots[7] and len(roots) == 122


def test_similar_lines_against_all_pairs(spark, docs, empty):
    found = lines.drop_similar_lines(docs).collect()
    shingles = lambda s: {s[k : k + 10] for k in range(len(s) - 9)} if len(s) >= 10 else {s}
    every = sorted((r[0], i, line) for r in odd_rows()[:18] for i, line in enumerate((r[1] or "").split("\n")) if line.strip(" "))
    sets, group = [shingles(line) for *_, line in every], list(range(len(every)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if len(a & b) >= 0.8 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    gone = {}
    for i, (doc, place, _) in enumerate(every):
        if group[i] in group[:i]:
            gone.setdefault(doc, set()).add(place)
    texts = {r[0]: r[1] for r in odd_rows() if r[0] is not None}
    for row in found:
        if row.doc_id is None or texts[row.doc_id] is None:
            assert row.n_removed == 0
            continue
        left = [x for i, x in enumerate(texts[row.doc_id].split("\n")) if i not in gone.get(row.doc_id, ())]
        assert (row.text, row.n_removed) == ("\n".join(left), len(gone.get(row.doc_id, ())))
    assert len(found) == len(odd_rows())
    assert lines.drop_similar_lines(empty).count() == 0
    clashing = docs.withColumns({"gone": F.lit(5), "n_lines": F.lit(7)})
    kept = lines.drop_similar_lines(clashing, counts=False)
    assert kept.columns == clashing.columns
    assert {(r.gone, r.n_lines) for r in kept.collect()} == {(5, 7)}


def test_short_lines_with_one_more_character_are_found(spark):
    # Made-up lines; the second of each pair has one character more.
    pairs = [(line, line + ".") for line in ["Click on these pools", *(sentence(s, 9)[: 14 + s % 17] for s in range(100, 400))]]
    rows = [(2 * i + k, line) for i, pair in enumerate(pairs) for k, line in enumerate(pair)]
    found = lines.drop_similar_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert [r.doc_id for r in found if r.doc_id % 2 and not r.n_removed] == []


def test_lines_that_are_too_different_are_not_fetched_in_pairs(spark, monkeypatch):
    # A made-up line in 80 versions, each with five other words; no two versions are similar enough.
    words, rows = sentence(5, 60).split(" "), []
    for i in range(80):
        version = list(words)
        for k, place in enumerate(np.random.default_rng(i).choice(60, 5, replace=False)):
            version[place] = sentence(1000 + 5 * i + k, 1)
        rows.append((i, " ".join(version)))
    compared, similar = [], lines._similar

    def counted(pairs, texts):
        compared.append(pairs.count())
        return similar(pairs, texts)

    monkeypatch.setattr(lines, "_similar", counted)
    found = lines.drop_similar_lines(spark.createDataFrame(rows, "doc_id bigint, text string"))
    sets = [{t[k : k + 10] for k in range(len(t) - 9)} for _, t in rows]
    links = sum(len(a & b) >= 0.8 * len(a | b) for i, a in enumerate(sets) for b in sets[:i])
    assert found.agg({"n_removed": "sum"}).first()[0] <= links
    assert sum(compared) <= links + 80


def test_lines_that_share_several_groups_are_compared_once(spark):
    # 30 made-up lines in three groups, none linked yet; their sketches rule out no pair.
    rows = [(key, line, 0, line) for key in (5, -6, 7) for line in range(30)]
    placed = spark.createDataFrame(rows, "key bigint, line_id bigint, first bigint, part bigint")
    sketches = spark.range(30).select(F.col("id").alias("line_id"), F.lit(50).alias("n"), *[F.lit(0).alias(b) for b in lines.BITS])
    pairs = [tuple(sorted((r.a, r.b))) for r in lines._pairs_apart(placed, sketches).collect()]
    assert sorted(pairs) == [(a, b) for a in range(30) for b in range(a + 1, 30)]


def test_large_batches_are_handled_in_small_slices():
    batch = pa.RecordBatch.from_pydict({"text": ["x" * 10_000] * 1000})
    parts = list(slices([batch]))
    assert sum(p.num_rows for p in parts) == 1000 and max(p.nbytes for p in parts) < 3 << 20


def test_suffix_arrays_against_sorting():
    draw = np.random.default_rng(3)
    for _ in range(300):
        text = draw.integers(0, draw.integers(1, 5), draw.integers(1, 50)) * draw.choice([1, 5000])
        values = text.tolist()
        order = suffix_array(text)
        assert order.tolist() == sorted(range(len(values)), key=lambda i: values[i:])
        common = permuted_common_prefixes(text, order, 4)
        for before, at in zip(order, order[1:]):
            shared = next((k for k in range(4) if values[at + k : at + k + 1] != values[before + k : before + k + 1] or at + k == len(values)), 4)
            assert common[at] == shared


def test_repeated_passages_against_every_start(docs, empty):
    found = repeats.drop_repeated_passages(docs).collect()
    seen, expected = set(), {}
    for doc, text, *_ in odd_rows()[:18]:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 99):
            string = data[k : k + 100]
            gone[k : k + 100] |= string in seen
            seen.add(string)
        left = np.frombuffer(data, np.uint8)[~gone].tobytes()
        expected[doc] = len(data), int(gone.sum()), int((np.diff(np.r_[0, gone]) == 1).sum()), hashlib.sha256(left).digest()
    for row in found:
        if row.doc_id is not None:
            assert (row.n_bytes, row.n_removed, row.n_spans, hashlib.sha256(row.kept).digest()) == expected[row.doc_id]
        else:
            assert row.n_removed == 0
    assert len(found) == len(odd_rows())
    assert repeats.drop_repeated_passages(empty).count() == 0


def test_text_that_repeats_itself_at_short_distance_travels_in_few_segments(spark):
    texts = [" " * 1_000_000, "ab" * 20_000, "x" + " " * 99, "abc" * 33 + "a", "y" * 101]
    text = np.frombuffer("".join(texts).encode(), np.uint8)
    assert len(repeats.segments(text, np.cumsum([len(t) for t in texts]), 100)[0]) < 300
    found = repeats.drop_repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    removed = {row.doc_id: (row.n_removed, row.n_spans) for row in found.collect()}
    assert removed == {0: (999_999, 1), 1: (39_998, 1), 2: (0, 0), 3: (0, 0), 4: (100, 1)}


@pytest.mark.parametrize("width", [16, 60])
def test_a_short_string_shared_by_many_documents_is_not_gathered_in_one_task(monkeypatch, spark, width):
    # Made-up texts around one string, whose first 16 bytes have the smallest hash in nearly all of them.
    draw = np.random.default_rng(8)
    letters = draw.integers(97, 123, 3_000_000).astype(np.uint8)
    at = int(repeats._hashes(letters).argmin())
    shared, noise = letters[at : at + width].tobytes().decode(), letters.tobytes().decode()
    around = [(noise[k : k + 90], noise[k + 90 : k + 180]) for k in range(0, 8000 * 180, 180)]
    around += [(b[:20] + a[20:], c[:70] + b[70:]) for (a, c), (b, _) in zip(around[:300], around[300:600])]
    rows = [(i, a + shared + b) for i, (a, b) in enumerate(around)]
    compare = repeats._compare

    def bounded(batches, length):
        def watched():
            sizes = {}
            for batch in batches:
                for key, content in zip(batch.column("hash").to_pylist(), batch.column("bytes").to_pylist()):
                    sizes[key] = sizes.get(key, 0) + len(content)
                    assert sizes[key] <= 1 << 20
                yield batch

        yield from compare(watched(), length)

    monkeypatch.setattr(repeats, "_compare", bounded)
    found = repeats.drop_repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    seen, expected = set(), {}
    for doc, text in rows:
        gone = np.zeros(len(text), bool)
        for k in range(len(text) - 99):
            gone[k : k + 100] |= text[k : k + 100] in seen
            seen.add(text[k : k + 100])
        expected[doc] = int(gone.sum())
    assert {r.doc_id: r.n_removed for r in found} == expected
    assert sum(n > 0 for n in expected.values()) == 300


def test_vectors_against_all_pairs(spark):
    draw = np.random.default_rng(5)
    base = draw.normal(size=(300, 20))
    near = base[:200] + draw.normal(size=(200, 20)) * 0.3
    rows = [(i, v.tolist()) for i, v in enumerate(np.r_[base, near, base[:30], near[:1].repeat(40, 0)])]
    odd = [None, [], [0.0] * 20, [1.0, None], [float("nan")] * 20, [float("inf"), 1.0]]
    rows += [(1000 + i, v) for i, v in enumerate(odd)] + [(None, base[0].tolist())]
    found = {r.vec_id: r for r in embeddings.near_duplicates(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).collect()}
    units = np.array([v for i, v in rows if i is not None and i < 1000])
    units /= np.linalg.norm(units, axis=1)[:, None]
    a, b = np.nonzero(units @ units.T >= 0.9)
    expected = merge_labels(np.arange(len(units)), a, b)
    links = np.bincount(a, minlength=len(units)) - 1
    assert sum(found[i].n_links for i in range(len(units))) >= 0.98 * links.sum() > 0
    assert np.mean([found[i].component_id == expected[i] for i in range(len(units))]) > 0.98
    assert all(found[1000 + i].n_links == 0 and found[1000 + i].kept for i in range(len(odd)))
    assert len(found) == len(rows)
    assert embeddings.near_duplicates(spark.createDataFrame([], "vec_id bigint, embedding array<float>")).count() == 0


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def test_personal_data_patterns_against_plain_expressions():
    # Made up for the test; none of these belongs to anybody.
    texts = [
        "a@b.c @x.y@z.w a@b a@@b.c.d,", "1.2.3.4.5.6.7.8 256.1.1.1 0001.2.3.4", "4111 1111-1111 1111 41111111111111112",
        "+1 (555) 010-99 99 10.1.1.1 +49+491234567 +1-- 2", "x" * 50_000 + "@a.b " + "7" * 50_000, "é é@é.é jo@é.fr jo@fr.é",
    ]
    draw = np.random.default_rng(2)
    texts += ["".join(draw.choice(list("ab@.+-() 0123456789"), 80)) for _ in range(400)]

    def passes(kind, found):
        digits = re.sub("[^0-9]", "", found)
        doubled = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
        return {
            "email": True, "ip": kind == "ip" and all(int(x) <= 255 for x in found.split(".")),
            "card": 16 <= len(digits) <= 19 and doubled % 10 == 0, "phone": 8 <= len(digits) <= 15,
        }[kind]

    for text in texts:
        if len(text) > 1000:
            assert personal_data.pattern_spans(text) == [(0, 0, 50_004)]
            continue
        expected = [(k, *m.span()) for k, (kind, p) in enumerate(PATTERNS.items()) for m in re.finditer(p, text) if passes(kind, m[0])]
        assert personal_data.pattern_spans(text) == expected


def test_a_known_number_is_found_again_where_it_is_shortened(spark, docs, empty):
    # Made up for the test.
    texts = [f"call +1 (555) 010-{i:04d} today, or 555010{i:04d} tomorrow, order 12 of {i}" for i in range(300)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = personal_data.personal_data(rows).collect()
    assert all(any(s.kind == "phone" and not s.added for s in r.spans) for r in found)
    assert all(not s.added or texts[r.doc_id][s.start : s.end].startswith("555") for r in found for s in r.spans)
    assert personal_data.personal_data(docs).count() == len(odd_rows())
    assert personal_data.personal_data(empty).count() == 0


def test_spans_do_not_depend_on_the_texts_beside_them():
    # Made-up numbers; the last text holds only one that no pattern matches.
    texts = [f"Call +1 555 010 {n} or 555010{n}, card 4111 1111 1111 1111, 10.0.0.{n % 250}" for n in range(1000, 1060)]
    texts += ["555 0101234 12", "plain words", "order 5550101003", "0" * 5000 + ".1.1.1", "9" * 3000]
    field = personal_data.Field.from_counts(personal_data.count_potentials(texts))
    together = personal_data.find_spans(texts, field)
    assert together == [personal_data.find_spans([text], field)[0] for text in texts]
    assert [base for base, _ in together][-2] == [(1, 0, 5006)]


def test_quality_rules_tell_junk_from_prose_in_unseen_texts(spark, docs, empty):
    # Junk made up for the test: one word over and over, or symbols behind every word.
    junk = lambda i: f"{sentence(i, 1)} " * 60 if i % 2 else sentence(i, 60).replace(" ", "%%% ")
    rows = [(i, junk(i) if i % 3 == 0 else sentence(i, 60), float(i % 3 > 0)) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, label double")
    rules = quality.fit_rules(table.where("doc_id < 300"))
    scored = table.where("doc_id >= 300").select("label", rules.score("text").alias("score")).collect()
    assert np.mean([(r.score >= 0.7) == (r.label == 1) for r in scored]) > 0.97
    assert all(0 <= r[0] <= 1 for r in docs.select(rules.score("text")).collect())
    constant = quality.fit_rules(empty.select("text", F.lit(1.0).alias("label")))
    assert docs.select(constant.score("text")).first()[0] == pytest.approx(0.5)


def test_toxic_words_are_found_in_unseen_texts(spark, docs, empty):
    # "Insults" made up for the test.
    insults = ["blorf", "grunkel", "snarvix", "pludge"]
    def text(i):
        words = sentence(i, 80).split()
        if i % 4 == 0:
            for k in range(5):
                words.insert((i * 7 + k * 13) % 80, insults[(i // 4 + k) % 4])
        return " ".join(words)
    rows = spark.createDataFrame([(i, text(i), float(i % 4 == 0)) for i in range(600)], "doc_id bigint, text string, label double")
    model = toxicity.fit(rows.where("doc_id < 400"))
    scores = {r.doc_id: r.score for r in model.score(rows.where("doc_id >= 400")).collect()}
    assert np.mean([(s >= 0.7) == (i % 4 == 0) for i, s in scores.items()]) > 0.97
    assert model.score(docs).count() == len(odd_rows())
    assert toxicity.fit(empty.select("text", F.lit(0.0).alias("label"))).score(docs).where("score != 0").count() == 0


def test_fold_is_the_checksum_of_the_id(spark):
    from tillsight.llm.training import fold

    rows = spark.range(50).select(F.col("id"), F.col("id").alias("doc_id")).select("id", fold(4).alias("fold")).collect()
    assert all(r.fold == zlib.crc32(str(r.id).encode()) % 4 for r in rows)


def test_segments_are_compared_in_any_batches():
    draw = np.random.default_rng(6)
    # Few made-up hashes and contents, so that groups run over the ends of batches.
    rows = sorted({tuple(map(int, r)) for r in draw.integers(0, [60, 3, 9, 4], (400, 4))})
    inner = {(h, c): bool(draw.random() < 0.2) for h, c, _, _ in rows}
    table = pa.table({
        **{name: [r[i] for r in rows] for i, name in enumerate(["hash", "content", "doc_id", "start"])},
        "starts": pa.array([5] * len(rows), pa.int32()), "inner": [inner[r[:2]] for r in rows], "copy": [False] * len(rows),
    })
    first = {key: min(r for r in rows if r[:2] == key) for key in inner}
    unlike = {r for key, r in first.items() if inner[key] or sum(h == key[0] for h, _ in inner) > 1}
    expected = sorted([(h, d, s, True) for h, c, d, s in rows if first[h, c] != (h, c, d, s)] + [(h, d, s, False) for h, _, d, s in unlike])
    for size in (1, 7, 400):
        found = pa.Table.from_batches(repeats.shared_segments(iter(table.to_batches(size)))).to_pylist()
        assert sorted((r["hash"], r["doc_id"], r["start"], r["copy"]) for r in found) == expected


def test_a_passage_of_many_documents_has_few_rows_per_hash_and_one_span(spark):
    # A made-up notice that all documents hold.
    notice = sentence(3, 120)
    docs = spark.createDataFrame([(i, f"{sentence(i + 10, 8)} {notice}") for i in range(300)], "doc_id bigint, text string").coalesce(1)
    filed = repeats._filed(docs, 100)
    assert filed.groupBy("hash", "content").count().agg(F.max("count")).first()[0] == 1
    copies = filed.where("copy").selectExpr("doc_id", "start as begin", "start + starts + 99 as end")
    assert copies.count() > 10 * 299
    assert {len(r.spans) for r in repeats._merged(copies).collect()} == {1}


def test_sketches_hold_one_row_per_line_while_grouping(spark):
    texts = [sentence(s, 30) for s in range(20)] + ["-" * 50, "short", sentence(1, 9) * 3]
    rows = spark.createDataFrame(list(enumerate(texts)), "line_id bigint, line string")
    sketches = lines._sketches(rows)
    plan = sketches._jdf.queryExecution().sparkPlan().toString()
    assert set(re.findall(r"Aggregate\(keys=\[([^]]*)\]", re.sub(r"#\d+L?", "", plan))) == {"line_id"}
    members = {r.line_id: set(r.h) for r in rows.select("line_id", lines.shingle_hashes("line").alias("h")).collect()}
    for row in sketches.collect():
        bits = [0] * lines.WORDS
        for h in members[row.line_id]:
            bits[h >> 6 & lines.WORDS - 1] ^= 1 << (h & 63)
        assert row.n == len(members[row.line_id])
        assert [row[name] % (1 << 64) for name in lines.BITS] == bits


def test_groups_of_up_to_three_lines_are_compared_only_once(spark, monkeypatch):
    # Made-up lines: groups of up to three, of which no two need a second look.
    texts = [f"{sentence(s, 40)}{end}" for s in range(10) for end in ("", ".", " or so")[: 1 + s % 3]]
    tables, write = {}, lines.written
    monkeypatch.setattr(lines, "written", lambda df, name: tables.setdefault(name, write(df, name)))
    docs = spark.createDataFrame([(i, f"{text}\n\n{text[::-1]}") for i, text in enumerate(texts)], "doc_id bigint, text string")
    found = lines.drop_similar_lines(docs).collect()
    assert tables["band-groups"].count() > 0 and tables["placed-members"].count() == 0
    assert {r.n_lines for r in found} == {3}
    assert sum(r.n_removed > 0 for r in found) == len(texts) - 10


def test_lines_of_characters_beyond_the_basic_plane_are_compared(spark):
    # Made-up lines of old Italic letters; the second of each pair has one letter more.
    letters = [[chr(0x10300 + (7 * s + k * k * (s + 3)) % 31) for k in range(40)] for s in range(20)]
    rows = [(2 * i + k, "".join(line) + "\U00010300" * k) for i, line in enumerate(letters) for k in range(2)]
    found = lines.drop_similar_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert [r.doc_id for r in found if r.doc_id % 2 and not r.n_removed] == []
