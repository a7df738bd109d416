"""The purchase landing stream: reading arrivals, and replaying a table as arrivals.

In production the shop system drops Parquet files into a landing folder and
the jobs read it with ``readStream``.  ``replay_landing`` turns a stored
purchases table into such a folder, one sub-folder per arrival period in
``ingested_at`` order (oldest written first), which a file stream then reads
back period by period -- the way a backfill or a rehearsal of the live jobs
runs.  The replay does not change, add or drop rows.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.schemas import PURCHASES
from tillsight.sources.tables import complete_copy

PERIOD_FORMATS = {"day": "yyyy-MM-dd", "week": "yyyy-MM-dd", "month": "yyyy-MM"}


def _period(col, period: str):
    if period == "week":
        return F.date_trunc("week", col).cast("date")
    return F.date_format(col, PERIOD_FORMATS[period])


def replay_landing(
    purchases: DataFrame, landing: str, period: str = "month", files_per_period: int = 1
) -> str:
    """Write ``purchases`` under ``landing`` as arrival-ordered period folders.

    One Spark job writes every period; the period folders are then renamed
    ``arrivals-000000, arrivals-000001, ...`` in arrival order and their
    files' modification times set in that order, which is the order a file
    stream reads them.  Returns the glob that a file stream reads.  Each replay
    writes a new folder below ``landing`` and marks it when complete (``_SUCCESS``); one
    completed earlier is reused as it is, one that was stopped is left alone.
    """
    spark = purchases.sparkSession
    done = complete_copy(spark, landing)
    if done:
        return os.path.join(done, "arrivals-*")
    replay = os.path.join(landing, uuid.uuid4().hex[:12])
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(replay).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    staging = os.path.join(replay, "_staging")
    keyed = purchases.withColumn("_period", _period(F.col("ingested_at"), period).cast("string"))
    # Periods spread over the tasks; each period is split into at most
    # files_per_period files by a hash of the row.
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in purchases.columns]), F.lit(files_per_period))
    keyed.repartition("_period", salt).write.partitionBy("_period").option("compression", "zstd").parquet(staging)
    folders = sorted(
        (status.getPath() for status in fs.listStatus(path(staging)) if status.isDirectory()),
        key=lambda p: p.getName(),
    )
    base_time = 1_000_000_000_000  # milliseconds; only the order matters
    for i, folder in enumerate(folders):
        target = path(os.path.join(replay, f"arrivals-{i:06d}"))
        if not fs.rename(folder, target):
            raise OSError(f"could not move {folder} to {target}")
        for status in fs.listStatus(target):
            fs.setTimes(status.getPath(), base_time + 1000 * i, -1)
    fs.create(path(os.path.join(replay, "_SUCCESS"))).close()
    return os.path.join(replay, "arrivals-*")


def read_arrivals(spark: SparkSession, source: str, max_files_per_trigger: int = 1) -> DataFrame:
    """The purchase stream from a landing folder or glob, with the declared schema."""
    return (
        spark.readStream.schema(PURCHASES)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(source)
    )
