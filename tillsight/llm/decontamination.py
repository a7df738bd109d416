"""Find benchmark passages in documents by Wu-Manber multi-pattern search.

Texts are normalised to lower-case words joined by single spaces.  The
patterns are all runs of ``window_words`` consecutive words of each benchmark
item (a shorter item is one pattern), each with the spaces around it, so that
only whole words match.

A table over hashed blocks of up to eight bytes says how far the search may
move on when it sees a block: far for blocks that no pattern holds, a little
for blocks near a pattern's end, and not at all for a possible occurrence.
Those are looked up in buckets by the patterns' leading bytes and compared
directly.  Many stretches of text are searched side by side, with one NumPy
step moving all of them.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.common import slices, utf8, written

# Bytes that separate words: ASCII other than digits and letters.  Upper case is lowered before.
_SEPARATORS = bytes(b for b in range(128) if not re.match(rb"[0-9a-z]", bytes([b])))
_TO_SPACE = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))
BLOCK = 8
TABLE_BITS = 20
LANE_BYTES = 4096
# Patterns at least this long are searched apart from shorter ones, which allow only short moves.
LONG_PATTERN = 32
# Item text that is compiled and sent to the executors at once.
ITEM_BYTES = 8 << 20

SCHEMA = (
    "doc_id bigint, n_words bigint, n_hit bigint, item_ids array<string>, "
    "spans array<struct<first_word: bigint, end_word: bigint>>"
)


def words_of(text: bytes) -> list[bytes]:
    """Lower-case words of a UTF-8 text: runs of ASCII letters, digits and non-ASCII characters."""
    return text.lower().translate(_TO_SPACE).split()


class PatternTables:
    """Shift table and buckets for patterns of at least ``self.reach`` bytes."""

    def __init__(self, patterns: dict[bytes, set]):
        self.reach = min(map(len, patterns))
        self.block = min(BLOCK, self.reach)
        self.mask = np.uint64((1 << (8 * self.block)) - 1)
        self.shift = np.full(1 << TABLE_BITS, self.reach - self.block + 1, np.int32)
        heads = list({p[: self.reach] for p in patterns})
        joined = np.frombuffer(b"".join(heads) + bytes(BLOCK), np.uint8)
        starts = np.arange(len(heads)) * self.reach
        for end in range(self.block, self.reach + 1):
            slots = self._slots(joined, starts + end - self.block)
            np.minimum.at(self.shift, slots, self.reach - end)
        self.buckets = defaultdict(list)
        for pattern, items in patterns.items():
            self.buckets[pattern[: self.reach]].append((pattern, sorted(items)))

    def _slots(self, data: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Table slot of the block that starts at each position."""
        every = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
        mixed = (every[positions] & self.mask) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - TABLE_BITS)).astype(np.int64)

    def possible(self, data: np.ndarray, length: int) -> np.ndarray:
        """Positions where the shift table lets a pattern begin; ``data`` has ``BLOCK`` spare bytes."""
        last = length - self.reach + 1
        at = np.arange(0, max(last, 0), LANE_BYTES)
        end = np.minimum(at + LANE_BYTES, last)
        found = []
        while len(at):
            move = self.shift[self._slots(data, at + self.reach - self.block)]
            found.append(at[move == 0])
            at = at + np.maximum(move, 1)
            open_lanes = at < end
            at, end = at[open_lanes], end[open_lanes]
        return np.sort(np.concatenate(found)) if found else np.empty(0, np.int64)

    def occurrences(self, text: bytes, data: np.ndarray) -> Iterator[tuple[int, int, list]]:
        """``start, end, items`` of every occurrence in ``text``."""
        for start in self.possible(data, len(text)).tolist():
            for pattern, items in self.buckets.get(text[start : start + self.reach], ()):
                if text.startswith(pattern, start):
                    yield start, start + len(pattern), items


def compile_patterns(items: list[tuple[str | None, str | None]], window_words: int) -> list[PatternTables]:
    """Search tables for the windows of (item id, text) rows."""
    patterns: dict[bytes, set] = defaultdict(set)
    for item, text in items:
        words = words_of((text or "").encode())
        for k in range(max(1, len(words) - window_words + 1) if words else 0):
            patterns[b" " + b" ".join(words[k : k + window_words]) + b" "].add(item)
    long = {p: i for p, i in patterns.items() if len(p) >= LONG_PATTERN}
    short = {p: i for p, i in patterns.items() if len(p) < LONG_PATTERN}
    return [PatternTables(group) for group in (long, short) if group]


def search(texts: list[bytes], tables: list[PatternTables]) -> list[tuple[int, int, list, list]]:
    """For each text: number of words, words hit, ids of the items found, spans of hit words."""
    split = [words_of(text) for text in texts]
    joined = [b" " + b" ".join(words) + b" " for words in split]
    starts = np.cumsum([0] + [len(text) + 1 for text in joined])
    whole = b"\n".join(joined)
    data = np.frombuffer(whole + bytes(BLOCK), np.uint8)
    found = defaultdict(list)
    for table in tables:
        for start, end, items in table.occurrences(whole, data):
            found[int(np.searchsorted(starts, start, "right")) - 1].append((start, end, items))
    results = []
    for i, words in enumerate(split):
        if i not in found:
            results.append((len(words), 0, [], []))
            continue
        gaps = np.flatnonzero(np.frombuffer(joined[i], np.uint8) == 32) + starts[i]
        change = np.zeros(len(words) + 1, np.int64)
        for start, end, _ in found[i]:
            change[np.searchsorted(gaps, start)] += 1
            change[np.searchsorted(gaps, end - 1)] -= 1
        hit = np.cumsum(change[:-1]) > 0
        edges = np.flatnonzero(np.diff(np.r_[False, hit, False].astype(np.int8))).reshape(-1, 2)
        names = sorted({item for _, _, items in found[i] for item in items})
        results.append((len(words), int(hit.sum()), names, edges.tolist()))
    return results


def _item_blocks(benchmark: DataFrame) -> Iterator[list[tuple[str, str]]]:
    """The benchmark's rows in blocks of about ``ITEM_BYTES`` of text."""
    block, size = [], 0
    rows = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text")
    for item, text in rows.toLocalIterator():
        block.append((item, text))
        size += len(text or "")
        if size >= ITEM_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window_words: int = 10) -> DataFrame:
    """Mark the words of ``docs`` (doc_id, text) that lie in a window of a ``benchmark`` item.

    Returns per document ``doc_id, n_words, n_hit, item_ids`` (sorted as
    strings) and ``spans`` of hit words (end exclusive).  A null or empty text
    has no words; items without words are never found; an item without id is
    listed as an empty string; equal items are all listed.  Every row of ``docs`` is
    returned, also with a missing or repeated doc_id.  The benchmark is compiled in
    blocks of bounded size, one at a time.  With more than one, the documents get
    numbers of their own, are read once for each block, and the findings are joined.
    """
    spark = docs.sparkSession

    def scan(rows: DataFrame, items: list) -> DataFrame:
        shared = spark.sparkContext.broadcast(items)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tables = compile_patterns(shared.value, window_words)
            for part in slices(batches):
                columns = list(zip(*search(utf8(part.column(1)), tables)))
                span = pa.list_(pa.struct([("first_word", pa.int64()), ("end_word", pa.int64())]))
                spans = [[{"first_word": a, "end_word": b} for a, b in row] for row in columns[3]]
                yield pa.RecordBatch.from_arrays(
                    [part.column(2), part.column(0), *(pa.array(c, pa.int64()) for c in columns[:2]),
                     pa.array(columns[2], pa.list_(pa.string())), pa.array(spans, span)],
                    ["row", "doc_id", "n_words", "n_hit", "item_ids", "spans"],
                )

        return rows.mapInArrow(run, f"row bigint, {SCHEMA}")

    texts = docs.select("doc_id", "text").withColumn("row", F.monotonically_increasing_id())
    blocks = _item_blocks(benchmark)
    first, second = next(blocks, []), next(blocks, None)
    if second is None:
        return scan(texts, first).drop("row")
    numbered = written(texts, "numbered-documents")
    every = written(scan(numbered, first), "benchmark-findings")
    for block in chain([second], blocks):
        every = every.union(written(scan(numbered, block).where("n_hit > 0"), "benchmark-findings"))
    hit_words = F.array_distinct(F.flatten(F.transform(
        F.flatten(F.collect_list("spans")), lambda s: F.sequence(s["first_word"], s["end_word"] - 1)
    )))
    joined = every.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"),
        F.first("n_words").alias("n_words"),
        F.array_sort(hit_words).alias("hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias("item_ids"),
    )
    missing = lambda step: F.filter("hit", lambda w: ~F.array_contains("hit", w + step))
    spans = F.zip_with(missing(-1), missing(1), lambda a, b: F.struct(a.alias("first_word"), (b + 1).alias("end_word")))
    return joined.select("doc_id", "n_words", F.size("hit").cast("long").alias("n_hit"), "item_ids", spans.alias("spans"))
