"""A growing table of fitted model parameters.

The table is a plain Parquet folder.  Every addition is one file, written by one task,
which Spark moves into place only when it is complete: a reader finds a new fit whole
or not at all.  Run one refresh at a time, since two at once would take the same number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.schemas import MODEL_FITS
from tillsight.sources.tables import folder_exists


def read_fits(spark: SparkSession, folder: str) -> DataFrame:
    """All fits stored in ``folder``; none if it does not exist yet."""
    if not folder_exists(spark, folder):
        return spark.createDataFrame([], MODEL_FITS)
    return spark.read.schema(MODEL_FITS).parquet(folder)


def add_fit(
    known: DataFrame, folder: str, bgnbd: dict, gamma_gamma: dict, penalizer: float, note: str | None = None
) -> int:
    """Store a new fit beside the earlier ones and return its number, one above the largest.

    ``known`` are fits from elsewhere; those that ``folder`` lacks are stored with the new one.
    """
    spark = known.sparkSession
    stored = read_fits(spark, folder)
    missing = known.select(*MODEL_FITS.names).join(stored.select("fit_id"), on="fit_id", how="left_anti")
    largest = stored.select("fit_id").unionByName(missing.select("fit_id")).agg(F.max("fit_id")).first()[0]
    fit_id = (largest or 0) + 1
    values = [float(bgnbd[k]) for k in ("r", "alpha", "a", "b")] + [float(gamma_gamma[k]) for k in ("p", "q", "v")]
    new = spark.range(1).select(
        F.lit(fit_id).cast("long").alias("fit_id"),
        F.localtimestamp().alias("fitted_at"),
        F.lit(float(penalizer)).alias("penalizer_coef"),
        *[F.lit(v).alias(k) for k, v in zip(("r", "alpha", "a", "b", "p", "q", "v"), values)],
        F.lit(note).cast("string").alias("note"),
    )
    missing.select(*MODEL_FITS.names).unionByName(new).coalesce(1).write.mode("append").parquet(folder)
    return fit_id
