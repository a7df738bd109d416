"""Global row numbers without a single-partition window.

``row_number().over(Window.orderBy(...))`` moves every row into one task.
Here the rows are sorted by a range-partitioned sort (Spark samples the keys,
so even one customer holding a third of the rows is split across tasks), each
row gets its index within its partition, and one small aggregate counts the
rows per partition.  The per-partition counts -- one number per partition,
bounded by the cluster's partition count, not by the data -- give each
partition's offset.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def with_global_row_number(df: DataFrame, order: list[Column], name: str = "row_number"):
    """Add ``name``: the 1-based position of each row in ``order``.

    ``order`` must be a total order (end it with a unique key) so that the
    numbering is reproducible when a lost partition is recomputed.  Returns
    ``(numbered_df, total_rows)``.
    """
    spark = df.sparkSession
    tagged = (
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    counts = tagged.groupBy("_pid").count().collect()
    offsets = []
    running = 0
    for row in sorted(counts, key=lambda r: r["_pid"]):
        offsets.append((row["_pid"], running))
        running += row["count"]
    if not offsets:
        return tagged.withColumn(name, F.lit(None).cast("long")).drop("_pid", "_mid"), 0
    offset_df = spark.createDataFrame(offsets, "_pid int, _offset long")
    local_index = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), _ROW_BITS)
    numbered = (
        tagged.join(F.broadcast(offset_df), on="_pid", how="inner")
        .withColumn(name, F.col("_offset") + local_index + F.lit(1))
        .drop("_pid", "_mid", "_offset")
    )
    return numbered, running
