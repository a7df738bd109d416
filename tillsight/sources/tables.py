"""Reading the Parquet tables a job works on."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.session import job_folder


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``.

    Parquet keeps the column statistics, so filters and column selections
    made later reach the scan (``PushedFilters`` / ``ReadSchema``).
    """
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "purchases")


def customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "customers")


def model_fits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "model_fits")


def csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "csv_lines")


def receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "receipts")


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, in any store that Spark reaches."""
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(location)


def version_of(*sources: DataFrame) -> str | None:
    """A short name for the files behind tables, from their paths, sizes and times.

    It changes when a file is added, removed or written again.  None if a table is not
    read straight from files.  Only the files' own data are looked at, not their rows' columns.
    """
    if not all(source.inputFiles() for source in sources):
        return None
    text = []
    for source in sources:
        files = source.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
        row = files.agg(F.count("*"), F.sum("file_size"), F.bit_xor(F.xxhash64(*files.columns))).first()
        text += map(str, row)
    return hashlib.sha256(" ".join(text).encode()).hexdigest()[:16]


def complete_copy(spark: SparkSession, folder: str) -> str | None:
    """A sub-folder of ``folder`` that a finished write left behind, or None."""
    if not folder_exists(spark, folder):
        return None
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    children = location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(location)
    paths = sorted(os.path.join(folder, c.getPath().getName()) for c in children)
    return next((p for p in paths if folder_exists(spark, os.path.join(p, "_SUCCESS"))), None)


def write_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in a new folder under the checkpoint root; return it read back."""
    path = job_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
