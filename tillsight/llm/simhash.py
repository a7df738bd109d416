"""Near-duplicate documents by SimHash fingerprints and a hierarchical index in Gray order.

Every document gets a 64-bit fingerprint of its word shingles.  Documents
whose fingerprints differ in at most ``max_bits`` bits are linked, and linked
documents form components.

Finding the links: equal fingerprints are one entry.  The 64 bits are cut into
``max_bits + 2`` blocks; two fingerprints within the distance agree in at least
two whole blocks, so every pair of blocks gives a key under which they meet.
Within a key, entries are sorted by their rank in the Gray code, which puts
fingerprints with few differing bits next to each other, and a tree is built
over groups of neighbours.  A node holds the bits that all its entries share,
less those its parents hold; a search adds up the differences on its way down
and leaves out a whole group once they exceed ``max_bits``.  Each task returns
only a spanning forest of the links it finds, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.common import slices, utf8, written
from tillsight.llm.components import connected_components, merge_labels

SEED = 42
FANOUT = 16
# Entries searched at once in a task, and open (entry, node) pairs, which bound its memory.
ENTRIES = 1 << 18
FRONTIER = 1 << 20
HASHES = 1 << 15
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of the UTF-8 ``text``: bit set where over half the shingle hashes have it set.

    ASCII letters are lower-cased and words are split at ASCII white space.  A
    text with fewer words than a shingle is one shingle; without words it is 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    starts = np.concatenate(([0], np.cumsum(lengths)))
    width = min(shingle_words, len(words))
    total = len(words) - width + 1
    begins, ends = starts[:total].tolist(), (starts[width:] - 1).tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for k in range(0, total, HASHES):
        hashes = [digest(joined[i:j], SEED) for i, j in zip(begins[k:k + HASHES], ends[k:k + HASHES])]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``doc_id, fingerprint`` (bigint holding the 64 bits) for every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            values = [fingerprint(text, shingle_words) for text in utf8(part.column(1))]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(values, pa.int64())], ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, fingerprint bigint")


def block_keys(max_bits: int) -> list[Column]:
    """A key for each pair of blocks, of which close fingerprints share at least one."""
    blocks = max_bits + 2
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    masks = [((1 << (high - low)) - 1) << low for low, high in zip(cuts, cuts[1:])]
    signed = lambda mask: mask - (1 << 64) if mask >> 63 else mask
    value = F.col("fingerprint")
    return [
        F.xxhash64(F.lit(i), value.bitwiseAND(F.lit(signed(x | y))))
        for i, (x, y) in enumerate(combinations(masks, 2))
    ]


def gray_rank(values: np.ndarray) -> np.ndarray:
    """Position of each 64-bit value in the reflected Gray code."""
    ranks = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        ranks ^= ranks >> np.uint64(shift)
    return ranks


class GrayIndex:
    """Trees over entries that are sorted by (group, Gray rank), one tree per group."""

    def __init__(self, groups: np.ndarray, values: np.ndarray):
        self.groups = groups
        # From the entries up: shared bits, their values, first child, number of children, group.
        self.levels = [(np.full(len(values), ALL), values, None, None, groups)]
        while True:
            mask, value, _, _, group = self.levels[-1]
            first = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
            if len(first) == len(group) and len(self.levels) > 1:
                break
            place = np.arange(len(group)) - np.repeat(first, np.diff(np.r_[first, len(group)]))
            begin = np.flatnonzero(place % FANOUT == 0)
            size = np.diff(np.r_[begin, len(group)])
            differing = ~mask | (value ^ np.repeat(value[begin], size))
            shared = ~np.bitwise_or.reduceat(differing, begin)
            self.levels.append((shared, value[begin] & shared, begin, size, group[begin]))

    def links(self, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of entries of one group, the first before the second, within the distance."""
        top = len(self.levels) - 1
        mask, value, _, _, group = self.levels[top]
        query = np.arange(len(self.groups))
        node = np.searchsorted(group, self.groups)
        far = np.bitwise_count((self.levels[0][1] ^ value[node]) & mask[node]).astype(np.int16)
        yield from self._descend(top, query, node, far, max_bits)

    def _descend(self, level, query, node, far, max_bits):
        if level == 0:
            if len(query):
                yield query, node
            return
        if len(query) > FRONTIER // FANOUT:
            half = len(query) // 2
            for part in (slice(half), slice(half, None)):
                yield from self._descend(level, query[part], node[part], far[part], max_bits)
            return
        mask, _, begin, size, _ = self.levels[level]
        count = size[node]
        parent = np.repeat(np.arange(len(node)), count)
        child = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + begin[node][parent]
        query, above = query[parent], mask[node][parent]
        below, value = self.levels[level - 1][:2]
        differing = (self.levels[0][1][query] ^ value[child]) & below[child] & ~above
        far = far[parent] + np.bitwise_count(differing)
        keep = far <= max_bits
        if level == 1:
            keep &= query < child
        yield from self._descend(level - 1, query[keep], child[keep], far[keep], max_bits)


def _search(keys: np.ndarray, values: np.ndarray, max_bits: int) -> pa.RecordBatch:
    """A spanning forest of the links between entries with equal keys."""
    order = np.lexsort((gray_rank(values), keys))
    keys, values = keys[order], values[order]
    same = keys[1:] == keys[:-1]
    shared = np.r_[False, same] | np.r_[same, False]
    keys, values = keys[shared], values[shared]
    labels = np.arange(len(keys))
    if len(keys):
        for a, b in GrayIndex(keys, values).links(max_bits):
            labels = merge_labels(labels, a, b)
    linked = np.flatnonzero(labels != np.arange(len(labels)))
    ends = [pa.array(values[x].view(np.int64)) for x in (labels[linked], linked)]
    return pa.RecordBatch.from_arrays(ends, ["a", "b"])


def close_pairs(distinct: DataFrame, max_bits: int = 4) -> DataFrame:
    """Edges ``a, b`` that connect exactly the fingerprints within ``max_bits`` of each other.

    ``distinct`` has one row per ``fingerprint``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in batches:
            keys = np.r_[keys, batch.column(0).to_numpy()]
            values = np.r_[values, batch.column(1).to_numpy().view(np.uint64)]
            if len(keys) > ENTRIES and keys[0] != keys[-1]:
                whole = np.searchsorted(keys, keys[-1])
                yield _search(keys[:whole], values[:whole], max_bits)
                keys, values = keys[whole:], values[whole:]
        yield _search(keys, values, max_bits)

    return (
        distinct.select(F.explode(F.array(*block_keys(max_bits))).alias("key"), "fingerprint")
        .repartition("key").sortWithinPartitions("key")
        .mapInArrow(run, "a bigint, b bigint")
    )


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Returns one row
    per input row: ``doc_id, fingerprint`` (bigint) and ``component_id``, the
    smallest doc_id that can be reached over links (its own for a document
    without links).  Null and empty texts have fingerprint 0 and are linked
    like others.  Rows with a null doc_id belong to components but never name
    them; a component of such rows only has a null component_id.  Repeated
    rows are returned as often as they come.
    """
    hashed = written(fingerprints(docs, shingle_words), "fingerprints")
    classes = written(hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = connected_components(close_pairs(classes, max_bits))
    placed = written(
        classes.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
        .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")),
        "placed-fingerprints",
    )
    smallest = written(placed.groupBy("root").agg(F.min("first_id").alias("component_id")), "components")
    members = written(placed.join(smallest, "root").select("fingerprint", "component_id"), "members")
    return hashed.join(members, "fingerprint").select("doc_id", "fingerprint", "component_id")
