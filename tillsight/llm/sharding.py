"""Deal documents into shards that all have the whole corpus's mixture of sources.

Proportional stratified interleaving: the rows of each source are shuffled by a
seeded hash and ranked; dividing the rank by the source's row count gives every
row a place between 0 and 1, and in any stretch of places each source has its
proportional share.  Rows sorted by place are cut into shards of equal row counts.

Neither ranking gathers a source or the corpus in one task.  Rows are first
split into many small bins by their hash (or place), the bins' counts are summed
up to give each bin its first rank, and rows are numbered within their bin only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.common import written

BINS_PER_PARTITION = 4


def assign_shards(docs: DataFrame, shards: int, seed: int = 20) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (position in the shard, from 0) to every row of ``docs``.

    ``docs`` needs a ``source`` column; null is a source like others.  Row
    counts of shards differ by at most one.  The result depends only on the
    rows and the seed; rows that are equal in every column are interchangeable.
    Input columns named ``shard`` or ``slot`` are replaced.  An empty table
    gives an empty one, and fewer rows than shards leave some shards empty.
    """
    spark = docs.sparkSession
    bins = BINS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    total = docs.count()
    source = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    rows = docs.select(
        F.struct(*[c for c in docs.columns if c not in ("shard", "slot")]).alias("row"),
        source.alias("stratum"), F.xxhash64(F.lit(seed), *docs.columns).alias("order"),
    ).withColumn("bin", F.pmod(F.shiftrightunsigned("order", 20), F.lit(bins)))

    of_source = Window.partitionBy("stratum")
    counts = rows.groupBy("stratum", "bin").agg(F.count("*").alias("in_bin"))
    firsts = counts.select(
        "stratum", "bin", _before("in_bin", of_source.orderBy("bin")).alias("before"),
        F.sum("in_bin").over(of_source).alias("of_source"),
    )
    rank = F.col("before") + F.row_number().over(Window.partitionBy("stratum", "bin").orderBy("order"))
    # A seeded start for each source keeps small sources from all landing in the same place.
    start = F.pmod(F.xxhash64(F.lit(seed), "stratum"), F.lit(1 << 20)) / F.lit(1 << 20)
    placed = rows.join(firsts, ["stratum", "bin"]).select(
        "row", "stratum", "order", ((rank - 1 + start) / F.col("of_source")).alias("place")
    )
    placed = written(placed.withColumn("bin", F.floor(F.col("place") * bins)), "places")

    firsts = placed.groupBy("bin").agg(F.count("*").alias("in_bin"))
    firsts = firsts.select("bin", _before("in_bin", Window.orderBy("bin")).alias("before"))
    numbered = Window.partitionBy("bin").orderBy("place", "stratum", "order")
    position = F.col("before") + F.row_number().over(numbered) - 1
    shard = F.expr(f"((position + 1) * {shards} - 1) div {max(total, 1)}")
    return (
        placed.join(firsts, "bin")
        .withColumn("position", position)
        .withColumn("shard", shard.cast("int"))
        .select("row.*", "shard", F.expr(f"position - (shard * {total}) div {shards}").alias("slot"))
    )


def _before(count: str, window: Window) -> Column:
    """Sum of ``count`` over the rows before the current one."""
    return F.coalesce(F.sum(count).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
