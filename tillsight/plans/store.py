"""A keyed table of totals that grows by small files, on plain Parquet folders.

Every merge writes only the totals of its new rows as a part of their own:
``<path>/v=<n>/data`` and ``<path>/v=<n>/PART``.  Reading adds the parts up with the store's
``fold``, a grouping by key that is additive (sums, minima, maxima, distinct keys).  A new
part is folded together with earlier ones of its size or less, so the table has few
parts, and the cost of a merge follows the new rows and not the size of the table.

The PART file names the first version that the part stands for, its rows, and the batches
in it, for example ``day=2024-03-01`` or ``batch=17``.  It is written last, under a temporary
name and then renamed: a merge stopped half-way leaves a version that is ignored.  A
batch that is recorded already changes nothing.  Together this gives exactly-once
merges without a transactional table format.

Folded parts are kept (readers may still hold them); prune them with the storage's
own retention tools.
"""

from __future__ import annotations

import logging
import os
import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Part:
    """A complete version: it stands for all batches merged in versions ``first`` to ``version``."""

    version: int
    first: int
    rows: int
    batches: frozenset[str]


class KeyedStore:
    def __init__(self, spark: SparkSession, path: str, schema: str, fold: Callable[[DataFrame], DataFrame]):
        self.spark, self.path, self.schema, self.fold = spark, path, schema, fold

    # Hadoop's file system API, so any shared storage works.
    def _fs(self, path: str):
        jpath = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), jpath

    def _file(self, version: int, name: str) -> str:
        return os.path.join(self.path, f"v={version}", name)

    def versions(self) -> list[int]:
        """All versions, complete or not."""
        fs, path = self._fs(self.path)
        names = [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
        return sorted(int(m[1]) for m in map(re.compile(r"v=(\d+)").fullmatch, names) if m)

    def _read_part(self, version: int) -> Part | None:
        fs, path = self._fs(self._file(version, "PART"))
        if not fs.exists(path):
            return None
        stream = fs.open(path)
        try:
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        head, *batches = text.splitlines()
        first, rows = map(int, head.split())
        return Part(version, first, rows, frozenset(batches))

    def parts(self) -> list[Part]:
        """The parts that make up the table, newest first."""
        found: list[Part] = []
        for version in reversed(self.versions()):
            if not found or version < found[-1].first:
                part = self._read_part(version)
                found += [part] if part else []
        return found

    def latest(self) -> int | None:
        """The newest complete version, or None."""
        parts = self.parts()
        return parts[0].version if parts else None

    def merged(self) -> set[str]:
        """The batches that the table holds."""
        return {batch for part in self.parts() for batch in part.batches}

    def _read(self, parts: list[Part]) -> DataFrame:
        tables = [self.spark.read.schema(self.schema).parquet(self._file(p.version, "data")) for p in parts]
        return self.fold(reduce(DataFrame.unionByName, tables)) if tables else self.spark.createDataFrame([], self.schema)

    def table(self) -> DataFrame:
        """All totals, one row per key."""
        return self._read(self.parts())

    def _write(self, rows: DataFrame, batches: Iterable[str], first: int | None = None) -> Part:
        """Write a new complete version; it stands for itself alone unless ``first`` is given."""
        version = max(self.versions(), default=-1) + 1
        data = self._file(version, "data")
        rows.write.parquet(data)
        part = Part(version, version if first is None else first, self.spark.read.schema(self.schema).parquet(data).count(), frozenset(batches))
        fs, final = self._fs(self._file(version, "PART"))
        temporary = self._fs(self._file(version, "_PART"))[1]
        out = fs.create(temporary, False)
        try:
            out.write(bytearray("\n".join([f"{part.first} {part.rows}", *sorted(part.batches)]) + "\n", "utf-8"))
        finally:
            out.close()
        if not fs.rename(temporary, final):
            raise OSError(f"could not commit {final}")
        return part

    def merge(self, batches: Iterable[str], build: Callable[[list[str]], DataFrame]) -> int | None:
        """Add the totals ``build(new_batches)`` unless all ``batches`` are merged; returns the version.

        ``build`` receives only the batches not yet merged, so one that was partly
        merged before a stop is never counted twice.
        """
        parts = self.parts()
        todo = sorted(set(batches).difference(*(p.batches for p in parts)))
        if not todo:
            return parts[0].version if parts else None
        newest = self._write(build(todo), todo)
        log.info("store %s: merged %d batches as version %d", self.path, len(todo), newest.version)
        # Fold earlier parts in while they are not much larger than what is folded so far.
        folded, rows = [newest], newest.rows
        for part in parts:
            if part.rows > 2 * rows:
                break
            folded.append(part)
            rows += part.rows
        if len(folded) > 1:
            newest = self._write(self._read(folded), set().union(*(p.batches for p in folded)), folded[-1].first)
        return newest.version
