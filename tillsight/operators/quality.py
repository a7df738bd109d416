"""Data-quality tables over the landing purchases and the customer master."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.timecols import MICROS_PER_DAY, elapsed_days, elapsed_micros
from tillsight.operators.cleaning import orphan_rows
from tillsight.schemas import PURCHASE_COLUMNS

LATE_MICROS = MICROS_PER_DAY  # a row is late when it arrives more than 24 hours after the purchase


def _late(df: DataFrame):
    return F.col("transaction_date").isNotNull() & (
        elapsed_micros("transaction_date", "ingested_at") > F.lit(LATE_MICROS)
    )


def purchase_quality_report(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """One row of counts: rows, null ids, orphans, null dates, null/zero/negative amounts,
    repeated rows and late rows.

    Customers are looked up once per id, after counting each id's rows, so the
    walk-in account is one row in that join; the repeated-row count is rows
    minus the distinct rows over all five columns.
    """
    per_id = purchases.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_rows"))
    orphans = orphan_rows(per_id, customers).agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("orphan_rows"))
    amount = F.col("amount")
    counts = purchases.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("customer_id").isNull()).alias("null_customer_id"),
        F.count_if(F.col("transaction_date").isNull()).alias("null_transaction_date"),
        F.count_if(amount.isNull() | F.isnan(amount)).alias("null_amount"),
        F.count_if(amount == 0).alias("zero_amount"),
        F.count_if(amount < 0).alias("negative_amount"),
        F.count_if(_late(purchases)).alias("late_rows"),
    )
    distinct_rows = purchases.dropDuplicates().agg(F.count(F.lit(1)).alias("_distinct"))
    return counts.crossJoin(orphans).crossJoin(distinct_rows).select(
        *[
            F.col(c).cast("long").alias(c)
            for c in (
                "rows",
                "null_customer_id",
                "orphan_rows",
                "null_transaction_date",
                "null_amount",
                "zero_amount",
                "negative_amount",
            )
        ],
        (F.col("rows") - F.col("_distinct")).cast("long").alias("repeated_rows"),
        F.col("late_rows").cast("long").alias("late_rows"),
    )


def duplicate_purchase_groups(purchases: DataFrame) -> DataFrame:
    """Distinct purchase rows that occur two or more times, with their number of copies."""
    return (
        purchases.groupBy(*PURCHASE_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
    )


def late_arrivals_report(purchases: DataFrame) -> DataFrame:
    """Per arrival date: rows, late rows and the worst delay in whole days among late rows."""
    late = _late(purchases)
    return purchases.groupBy(F.to_date("ingested_at").alias("ingest_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).cast("long").alias("late_rows"),
        F.max(F.when(late, elapsed_days("transaction_date", "ingested_at"))).alias("max_delay_days"),
    )


def repeated_customer_records(customers: DataFrame) -> DataFrame:
    """Customer ids with two or more records, how many are distinct, and whether they conflict."""
    distinct_records = customers.groupBy(*customers.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        distinct_records.groupBy("customer_id")
        .agg(
            F.sum("_copies").cast("long").alias("records"),
            F.count(F.lit(1)).alias("distinct_records"),
        )
        .filter(F.col("records") >= 2)
        .withColumn("conflicting", F.col("distinct_records") > 1)
    )


def customers_without_purchases(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Customer ids that no purchase row refers to, with their number of records.

    The purchase side is first reduced to its distinct ids (map-side), so the
    anti-join never sees the walk-in account's rows.
    """
    buyers = purchases.select("customer_id").filter(F.col("customer_id").isNotNull()).distinct()
    return (
        customers.groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("records"))
        .join(buyers, on="customer_id", how="left_anti")
    )


def first_purchase_mismatch(clean: DataFrame, customers: DataFrame) -> DataFrame:
    """Recorded first purchase against the earliest observed purchase, per customer id.

    ``clean`` may hold unknown customers; only those in ``customers`` are returned.
    """
    recorded = customers.groupBy("customer_id").agg(F.min("first_purchase").alias("recorded"))
    observed = (
        clean.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("transaction_date").alias("observed"))
    )
    both = recorded.join(observed, on="customer_id", how="left")
    status = (
        F.when(F.col("observed").isNull(), F.lit("no_purchase"))
        .when(F.col("observed") < F.col("recorded"), F.lit("before_record"))
        .when(F.col("observed") > F.col("recorded"), F.lit("after_record"))
        .otherwise(F.lit("match"))
    )
    return both.select("customer_id", "recorded", "observed", status.alias("status"))
