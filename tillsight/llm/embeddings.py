"""Near-duplicate vectors by product quantisation over inverted lists.

* Equal vectors are one entry that remembers its number of copies.
* A coarse k-means gives the inverted lists; what is left of a vector after
  subtracting its list's centre is coded by one small codebook per subspace.
  Both are fitted to a bounded sample; every vector is indexed.
* Each vector searches the ``probes`` lists nearest to it.  A table of its products
  with all codewords gives the approximate cosine to any coded vector by table lookup.
  The stored coding error bounds how far that can be off, so no pair of a searched
  list is lost; the remaining ones are compared exactly in double precision.

Large lists are split into blocks.  Tasks return link counts and a spanning forest
of the links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.common import small_enough, written
from tillsight.llm.components import connected_components, merge_labels

SUBSPACES, CODES = 8, 64
SAMPLE_ROWS = 16_384
LIST_ROWS, MOST_LISTS = 256, 4096
BLOCK_ROWS = 4096
QUERIES = 512


def _nearest(points: np.ndarray, centres: np.ndarray, count: int = 1) -> np.ndarray:
    """Indices of the ``count`` nearest centres of each point, nearest first."""
    far = (centres**2).sum(1) - 2 * points @ centres.T
    if count == 1:
        return far.argmin(1)[:, None]
    some = np.argpartition(far, count - 1, axis=1)[:, :count]
    return np.take_along_axis(some, np.take_along_axis(far, some, 1).argsort(1, kind="stable"), 1)


def _centres(points: np.ndarray, count: int, passes: int = 8) -> np.ndarray:
    """k-means centres, started from evenly spaced points of the shuffled sample."""
    centres = points[np.linspace(0, len(points) - 1, min(count, len(points))).astype(int)].copy()
    for _ in range(passes):
        own = _nearest(points, centres)[:, 0]
        sizes = np.bincount(own, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, own, points)
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres


@dataclass
class Codebook:
    """Centres of the inverted lists and the codewords of each subspace."""

    lists: np.ndarray
    words: np.ndarray  # subspace, code, component

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int) -> Codebook:
        coarse = _centres(sample, lists)
        rest = sample - coarse[_nearest(sample, coarse)[:, 0]]
        return cls(coarse, np.stack([_centres(part, CODES) for part in np.split(rest, SUBSPACES, 1)]))

    def encode(self, units: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of unit vectors in their lists, and the length of what the codes miss."""
        rest = np.split(units - self.lists[own], SUBSPACES, 1)
        codes = np.stack([_nearest(part, words)[:, 0] for part, words in zip(rest, self.words)], 1)
        missed = np.sqrt(sum(((p - w[c]) ** 2).sum(1) for p, w, c in zip(rest, self.words, codes.T)))
        return codes.astype(np.uint8), missed

    def products(self, units: np.ndarray) -> np.ndarray:
        """Product of each vector with every codeword: vector, subspace, code."""
        return np.stack([part @ words.T for part, words in zip(np.split(units, SUBSPACES, 1), self.words)], 1)


def _units(column: pa.Array, size: int) -> np.ndarray:
    """Unit vectors in double precision from a column of little-endian doubles."""
    values = np.frombuffer(b"".join(column.to_pylist()), "<f8").reshape(-1, size)
    return values / np.sqrt((values**2).sum(1))[:, None]


def _packed(vectors: DataFrame, size: int) -> DataFrame:
    """``entry, copies, vector``: vectors as doubles, filled up with zeros to ``size`` components."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for values in batch.column(2).to_pylist():
                values = np.array(values, "<f8")
                # A common factor changes no cosine and keeps squares within range.
                rows.append(np.r_[values / np.abs(values).max(), np.zeros(size - len(values))].tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(rows, pa.binary())], ["entry", "copies", "vector"])

    return vectors.mapInArrow(run, "entry bigint, copies bigint, vector binary")


class _Block:
    """One block of an inverted list, searched by vectors that arrive in batches."""

    def __init__(self, book: Codebook, size: int, similarity: float):
        self.book, self.size, self.similarity = book, size, similarity
        self.parts: list[pa.RecordBatch] = []
        self.ready = False

    def _prepare(self) -> None:
        rows = pa.Table.from_batches(self.parts).combine_chunks().to_batches()
        self.ready, self.empty = True, not rows
        if rows:
            self.ids, self.copies = (rows[0].column(c).to_numpy() for c in ("entry", "copies"))
            self.units = _units(rows[0].column("vector"), self.size)
            self.probes = np.array(rows[0].column("probes").to_pylist())
            self.codes, self.missed = self.book.encode(self.units, self.probes[:, 0])

    def search(self, batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """``node, links, other`` rows from one batch of searching vectors."""
        if not self.ready:
            self._prepare()
        if self.empty:
            return
        ids, copies = (batch.column(c).to_numpy() for c in ("entry", "copies"))
        units, home = _units(batch.column("vector"), self.size), np.array([p[0] for p in batch.column("probes").to_pylist()])
        centre = self.book.lists[self.probes[0, 0]]
        for k in range(0, len(ids), QUERIES):
            mine = units[k : k + QUERIES]
            tables = self.book.products(mine)
            close = (mine @ centre)[:, None] + self.missed[None]
            for j in range(SUBSPACES):
                close += tables[:, j][:, self.codes[:, j]]
            q, c = np.nonzero(close >= self.similarity - 1e-9)
            keep = ids[k + q] != self.ids[c]
            q, c = q[keep], c[keep]
            keep = np.einsum("ij,ij->i", mine[q], self.units[c]) >= self.similarity
            q, c = q[keep] + k, c[keep]
            if not len(q):
                continue
            # The other side counts the link itself if it searches this vector's list.
            unseen = (self.probes[c] != home[q][:, None]).all(1)
            nodes, links = np.r_[ids[q], self.ids[c][unseen]], np.r_[self.copies[c], copies[q][unseen]]
            names, at = np.unique(nodes, return_inverse=True)
            yield names, np.bincount(at, links).astype(np.int64), np.full(len(names), -1)
            names, ends = np.unique(np.r_[ids[q], self.ids[c]], return_inverse=True)
            labels = merge_labels(np.arange(len(names)), ends[: len(q)], ends[len(q) :])
            linked = np.flatnonzero(labels != np.arange(len(labels)))
            yield names[linked], np.zeros(len(linked), np.int64), names[labels[linked]]


def near_duplicates(vectors: DataFrame, similarity: float = 0.9, probes: int = 24) -> DataFrame:
    """Link the rows of ``vectors`` (vec_id, embedding) whose cosine reaches ``similarity``.

    Returns one row per input row: ``vec_id, n_links`` (other rows linked directly),
    ``component_id`` (smallest vec_id reachable over links) and ``kept`` (whether that
    is the row itself).  Null, empty and zero vectors, and those with null or
    non-finite components, have no links.  Shorter vectors count as filled up with
    zeros.  Rows with a null vec_id are returned without links.
    """
    spark, value = vectors.sparkSession, F.col("embedding").cast("array<double>")
    usable = (
        F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        & F.exists(value, lambda x: x != 0)
    )
    named = vectors.select("vec_id", F.when(usable, value).alias("embedding")).withColumns(
        {"h": F.when(usable, F.xxhash64("embedding")), "g": F.when(usable, F.hash("embedding"))}
    )
    classes = written(
        named.where("embedding is not null").groupBy("h", "g")
        .agg(F.min("vec_id").alias("entry"), F.count("*").alias("copies"), F.any_value("embedding").alias("embedding")), "different-vectors",
    )
    count, longest = classes.agg(F.count("*"), F.max(F.size("embedding"))).first()
    if not count:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    size = -(-longest // SUBSPACES) * SUBSPACES
    packed = _packed(classes.select("entry", "copies", "embedding"), size)
    chosen = packed.join(F.broadcast(classes.select("entry").orderBy(F.xxhash64("entry")).limit(SAMPLE_ROWS)), "entry")
    sample = _units(pa.array([bytes(r.vector) for r in chosen.orderBy(F.xxhash64("entry")).select("vector").collect()]), size)
    book = Codebook.fit(sample, min(MOST_LISTS, -(-count // LIST_ROWS)))
    shared, probes = spark.sparkContext.broadcast(book), min(probes, len(book.lists))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                near = _nearest(_units(batch.column(2), size), shared.value.lists, probes)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(near.tolist(), pa.list_(pa.int32()))], ["entry", "copies", "vector", "probes"])

    placed = written(packed.mapInArrow(place, "entry bigint, copies bigint, vector binary, probes array<int>"), "placed-vectors")
    # One row per inverted list, so never more than MOST_LISTS.
    blocks = placed.groupBy(F.col("probes")[0].alias("list")).agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    own = placed.withColumn("list", F.col("probes")[0]).join(F.broadcast(blocks), "list")
    own = own.withColumn("block", F.pmod(F.xxhash64("entry"), F.col("blocks")).cast("int")).withColumn("searching", F.lit(False))
    search = placed.withColumn("list", F.explode("probes")).join(F.broadcast(blocks), "list")
    search = search.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumn("searching", F.lit(True))
    columns = ["list", "block", "searching", "entry", "copies", "vector", "probes"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, block = None, None
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in range(3)], 1)
            cuts = np.r_[0, np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1, len(keys)]
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                if at != tuple(keys[a, :2]):
                    at, block = tuple(keys[a, :2]), _Block(shared.value, size, similarity)
                part = batch.slice(a, b - a)
                if not keys[a, 2]:
                    block.parts.append(part)
                    continue
                for found in block.search(part) if block.parts else ():
                    yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in found], ["node", "links", "other"])

    found = written(
        own.select(columns).union(search.select(columns)).repartition("list", "block")
        .sortWithinPartitions("list", "block", "searching").mapInArrow(compare, "node bigint, links bigint, other bigint"),
        "links",
    )
    links = found.where("links > 0").groupBy(F.col("node").alias("entry")).agg(F.sum("links").alias("links"))
    roots = connected_components(found.where("links = 0").select(F.col("node").alias("a"), F.col("other").alias("b")))
    roots = written(roots.toDF("entry", "root"), "roots")
    smallest = roots.groupBy("root").agg(F.min("entry").alias("component_id"))
    known = (
        classes.select("h", "g", "entry", "copies").join(links, "entry", "left")
        .join(roots.join(smallest, "root").select("entry", "component_id"), "entry", "left")
        .select("h", "g", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component_id", "entry").alias("component_id"))
    )
    joined = named.select("vec_id", "h", "g").join(small_enough(written(known, "known-vectors")), ["h", "g"], "left")
    component = F.coalesce("component_id", "vec_id")
    return joined.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"),
    )
