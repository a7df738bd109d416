"""Monthly activity, revenue, top spenders and gaps between purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.money import to_cents
from tillsight.functions.timecols import MICROS_PER_DAY, elapsed_micros, month_start
from tillsight.operators.cleaning import known_customer_rows
from tillsight.operators.cohorts import customer_months


def _dated(clean: DataFrame) -> DataFrame:
    return clean.filter(F.col("transaction_date").isNotNull())


def monthly_active_customers(
    clean: DataFrame,
    approximate: bool = False,
    rsd: float = 0.01,
    exact_below: int = 1_000,
    customers: DataFrame | None = None,
) -> DataFrame:
    """Distinct buying customers, purchases and exact revenue per calendar month.

    Purchases are grouped by customer and month first, so a heavy customer costs
    one partial row per month and map task, and unknown customers are dropped
    from these groups.  With ``approximate`` the count is a HyperLogLog++ sketch with
    relative standard deviation ``rsd`` (fixed memory per month); months whose
    estimate is near or below ``exact_below`` buyers are then counted exactly,
    which costs little because those months are small.
    """
    buyers = customer_months(clean, customers).withColumnRenamed("purchase_month", "month")
    distinct = (
        F.approx_count_distinct("customer_id", rsd)
        if approximate
        else F.count(F.lit(1))
    )
    out = buyers.groupBy("month").agg(
        distinct.cast("long").alias("active_customers"),
        F.sum("purchases").cast("long").alias("purchases"),
        F.sum("cents").cast("double").alias("revenue"),
    )
    if not approximate:
        return out
    # Months are bounded by the calendar, so their estimates fit on the Spark driver.
    margin = int(exact_below * (1 + 10 * rsd)) + 10
    small = [r["month"] for r in out.filter(F.col("active_customers") <= margin).select("month").collect()]
    if not small:
        return out
    exact = (
        buyers.filter(F.col("month").isin(*small))
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("_exact"))
    )
    return out.join(F.broadcast(exact), on="month", how="left").select(
        "month",
        F.coalesce(F.col("_exact"), F.col("active_customers")).cast("long").alias("active_customers"),
        "purchases",
        "revenue",
    )


def monthly_revenue_by_category(clean: DataFrame) -> DataFrame:
    """Purchases and exact revenue per month and stored category, plus month totals.

    ``rollup`` computes both levels in one aggregate; ``grouping`` tells a
    month-total row from a row whose category is null.
    """
    rolled = (
        _dated(clean)
        .withColumn("month", month_start("transaction_date"))
        .rollup("month", "category")
        .agg(
            F.count(F.lit(1)).alias("purchases"),
            F.coalesce(F.sum(to_cents("amount")), F.lit(0).cast("decimal(30,2)"))
            .cast("double")
            .alias("revenue"),
            F.grouping("month").alias("_gm"),
            F.grouping("category").alias("_gc"),
        )
    )
    return rolled.filter(F.col("_gm") == 0).select(
        "month",
        F.when(F.col("_gc") == 1, F.lit("all")).otherwise(F.lit("category")).alias("category_level"),
        "category",
        "purchases",
        "revenue",
    )


def top_spenders_by_month(clean: DataFrame, k: int = 10, customers: DataFrame | None = None) -> DataFrame:
    """The ``k`` biggest-spending customers of each month, ranked by exact spend then id.

    Spend per (month, customer) is a partial aggregate.  The rank filter is a
    ``row_number() <= k`` pattern, which Spark plans with a per-partition
    group limit before the shuffle, so each month moves at most k rows per
    map task.
    """
    spend = (
        _dated(clean)
        .filter(F.col("amount").isNotNull())
        .groupBy(month_start("transaction_date").alias("month"), "customer_id")
        .agg(F.sum(to_cents("amount")).alias("_cents"))
    )
    w = Window.partitionBy("month").orderBy(F.desc("_cents"), F.asc("customer_id"))
    return (
        known_customer_rows(spend, customers).withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("month", F.col("rank").cast("int").alias("rank"), "customer_id",
                F.col("_cents").cast("double").alias("spend"))
    )


def interpurchase_gaps(clean: DataFrame, pieces: int | None = None) -> DataFrame:
    """Per customer with two or more dated rows: purchases, mean and longest gap in days.

    The mean gap is (latest - earliest) / (purchases - 1).  The longest gap
    needs consecutive times; instead of a window over each customer (one task
    for a customer holding a third of all rows), rows are range-partitioned
    by (customer, time), which splits a heavy customer's history into time
    slices.  Gaps are taken within each slice by a window over (customer,
    slice), and the gaps between slices from the slices' first and last
    times; a customer has at most one slice per partition.
    """
    spark = clean.sparkSession
    n_parts = pieces or int(spark.conf.get("spark.sql.shuffle.partitions"))
    dated = _dated(clean).select("customer_id", "transaction_date")
    sliced = dated.repartitionByRange(n_parts, "customer_id", "transaction_date").withColumn(
        "_slice", F.spark_partition_id()
    )
    w_in = Window.partitionBy("customer_id", "_slice").orderBy("transaction_date")
    gaps = sliced.withColumn(
        "_gap", elapsed_micros(F.lag("transaction_date").over(w_in), F.col("transaction_date"))
    )
    slices = gaps.groupBy("customer_id", "_slice").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("transaction_date").alias("_first"),
        F.max("transaction_date").alias("_last"),
        F.max("_gap").alias("_max_in"),
    )
    w_s = Window.partitionBy("customer_id").orderBy("_first", "_slice")
    joined = slices.withColumn(
        "_gap_before", elapsed_micros(F.lag("_last").over(w_s), F.col("_first"))
    )
    per = joined.groupBy("customer_id").agg(
        F.sum("_n").alias("purchases"),
        F.min("_first").alias("_first"),
        F.max("_last").alias("_last"),
        F.greatest(F.max("_max_in"), F.max("_gap_before")).alias("_max_gap"),
    )
    day = F.lit(float(MICROS_PER_DAY))
    return per.filter(F.col("purchases") >= 2).select(
        "customer_id",
        F.col("purchases").cast("long").alias("purchases"),
        (
            elapsed_micros("_first", "_last").cast("double")
            / ((F.col("purchases") - 1) * F.lit(MICROS_PER_DAY)).cast("double")
        ).alias("mean_gap_days"),
        (F.col("_max_gap").cast("double") / day).alias("max_gap_days"),
    )
