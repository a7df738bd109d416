"""Helpers shared by the corpus operators: written intermediate tables and Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructField

from tillsight.session import job_folder

# Texts are handled in slices of about this many bytes, whatever the size of Spark's batches.
# Each Python worker holds a slice several times over: as Arrow data, as Python values and as results.
SLICE_BYTES = 2 << 20


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared checkpoint storage and read it back.

    This cuts the lineage, so a lost executor costs only the reading of files,
    and it fixes values that a repeated task might produce in another order.
    """
    path = job_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(batches: Iterator[pa.RecordBatch], limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches by rows until each holds at most ``limit`` bytes or a single row."""
    for batch in batches:
        todo = [batch]
        while todo:
            part = todo.pop()
            if part.num_rows > 1 and part.nbytes > limit:
                half = part.num_rows // 2
                todo += [part.slice(half), part.slice(0, half)]
            elif part.num_rows:
                yield part


def utf8(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of a string column; null becomes empty."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


# Key tables up to this size are sent whole to every executor; larger ones are joined by shuffle.
BROADCAST_BYTES = 32 << 20


def _bytes_of(field: StructField) -> Column:
    """About how many bytes a column's values take in memory."""
    column, kind = F.col(f"`{field.name}`"), field.dataType
    if isinstance(kind, (StringType, BinaryType)):
        size = F.octet_length(column) + 8
    elif isinstance(kind, ArrayType) and isinstance(kind.elementType, (StringType, BinaryType)):
        size = F.aggregate(column, F.lit(0).cast("long"), lambda total, v: total + F.coalesce(F.octet_length(v), F.lit(0)) + 8)
    elif isinstance(kind, (ArrayType, MapType)):
        size = F.size(column) * 16
    else:
        size = F.lit(8)
    return F.greatest(F.lit(8), F.coalesce(size, F.lit(8))).cast("long")


def small_enough(keys: DataFrame) -> DataFrame:
    """Mark a written key table for broadcast if its values take up to ``BROADCAST_BYTES``.

    The sizes of all values are summed up first.  Joins with the table then leave the
    other side where it is; beyond the bound Spark shuffles both sides, with the
    same result.
    """
    row = sum((_bytes_of(field) for field in keys.schema.fields), F.lit(8))
    total = keys.agg(F.sum(row)).first()[0] or 0
    return F.broadcast(keys) if total <= BROADCAST_BYTES else keys
