"""Report tables over segmented and scored customers.

All inputs here are at customer grain.  Means of doubles are taken over
exact decimal sums where the input is money, so the result does not depend on
how partitions are combined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.money import round_half_even_2
from tillsight.operators.ranking import with_global_row_number
from tillsight.operators.quantiles import exact_quantiles

CLV_TIERS = ("Low Value", "Medium Value", "High Value", "Top Value")

# Decimal type for exact sums of doubles: 20 integer and 18 fractional digits.
EXACT_SUM_TYPE = "decimal(38,18)"


def exact_sum(c: str):
    """Sum of a double column as exact decimals, so the result does not depend on
    how partitions are combined; returned as a double."""
    return F.sum(F.col(c).cast(EXACT_SUM_TYPE)).cast("double")


def exact_avg(c: str):
    """Mean of the non-null values of a double column from an exact decimal sum."""
    return (F.sum(F.col(c).cast(EXACT_SUM_TYPE)).cast("double") / F.count(c).cast("double"))


def segment_counts(segmented: DataFrame) -> DataFrame:
    """Customers per segment, largest first, then by name."""
    return (
        segmented.groupBy("Customer_Segment")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), F.asc("Customer_Segment"))
    )


def segment_characteristics(segmented: DataFrame) -> DataFrame:
    """Per segment mean recency, frequency and mean spend, two decimals (half to even)."""
    return segmented.groupBy("Customer_Segment").agg(
        round_half_even_2(F.avg("recency")).alias("recency"),
        round_half_even_2(F.avg("frequency")).alias("frequency"),
        round_half_even_2(F.avg("monetary_avg")).alias("monetary_avg"),
    )


def rfm_score_distribution(scored: DataFrame) -> DataFrame:
    """Customers per (R, F, M) score combination; null scores form their own value."""
    return scored.groupBy("R_score", "F_score", "M_score").agg(
        F.first("RFM_Score", ignorenulls=True).alias("RFM_Score"),
        F.count(F.lit(1)).alias("customers"),
    )


def purchase_count_distribution(rfm: DataFrame) -> DataFrame:
    """Customers by number of purchases."""
    return rfm.groupBy("frequency").agg(F.count(F.lit(1)).alias("customers"))


def revenue_concentration(rfm: DataFrame, groups: int = 10) -> DataFrame:
    """Share of revenue from each tenth of customers, biggest spenders first.

    Customers are ranked 1..N by ``monetary_sum`` descending then id; the
    group is ceil(10 rank / N).  Ranks come from a distributed sort with
    per-partition offsets, never a single-partition window.
    """
    base = rfm.select("customer_id", F.col("monetary_sum").cast("decimal(30,2)").alias("_rev"))
    numbered, n = with_global_row_number(
        base, [F.desc("_rev"), F.asc("customer_id")], name="_rank"
    )
    per = numbered.groupBy(
        F.ceil(F.col("_rank") * F.lit(groups) / F.lit(max(n, 1))).cast("int").alias("decile")
    ).agg(F.count(F.lit(1)).alias("customers"), F.sum("_rev").alias("_rev"))
    # At most ``groups`` rows remain, so the running total is a tiny window.
    w_all = Window.partitionBy()
    w_run = Window.orderBy("decile").rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum("_rev").over(w_all)
    return per.select(
        "decile",
        "customers",
        F.col("_rev").cast("double").alias("revenue"),
        F.when(total != 0, F.col("_rev").cast("double") / total.cast("double")).alias("revenue_share"),
        F.when(total != 0, F.sum("_rev").over(w_run).cast("double") / total.cast("double")).alias(
            "cumulative_share"
        ),
    ).orderBy("decile")


def clv_tiers(scored: DataFrame, approximate: bool = False, rank_error: float = 0.001) -> DataFrame:
    """Add ``clv_segment``: the CLV quartile's label, null for null CLV.

    bucket = 1 + [clv > q1] + [clv > q2] + [clv > q3]; equal values share a tier.
    """
    from tillsight.operators.quantiles import approx_quantiles, quartile_bucket

    if approximate:
        res = approx_quantiles(scored, "clv", [0.25, 0.5, 0.75], rank_error=rank_error)
    else:
        res = exact_quantiles(scored, "clv", [0.25, 0.5, 0.75])
    if not res:
        return scored.withColumn("clv_segment", F.lit(None).cast("string"))
    q1, q2, q3 = res[()]["q"]
    labels = F.array(*[F.lit(t) for t in CLV_TIERS])
    bucket = quartile_bucket("clv", q1, q2, q3)
    return scored.withColumn("clv_segment", F.when(bucket.isNotNull(), F.element_at(labels, bucket)))


def clv_tier_summary(tiered: DataFrame) -> DataFrame:
    """Per tier: count, mean/min/max/sum of CLV, mean frequency, mean spend, share of CLV.

    All four tiers appear, an empty one with count 0.  The share is
    100 x the tier's CLV sum over the total of the four sums.
    """
    spark = tiered.sparkSession
    agg = (
        tiered.filter(F.col("clv_segment").isNotNull())
        .groupBy("clv_segment")
        .agg(
            F.count(F.lit(1)).alias("clv_count"),
            exact_avg("clv").alias("clv_mean"),
            F.min("clv").alias("clv_min"),
            F.max("clv").alias("clv_max"),
            exact_sum("clv").alias("clv_sum"),
            F.avg("frequency").alias("frequency_mean"),
            exact_avg("monetary_avg").alias("monetary_avg_mean"),
        )
    )
    labels = spark.createDataFrame([(t, i) for i, t in enumerate(CLV_TIERS)], "clv_segment string, _o int")
    full = labels.join(agg, on="clv_segment", how="left")
    total = F.sum("clv_sum").over(Window.partitionBy())  # four rows
    return full.select(
        "clv_segment",
        F.coalesce("clv_count", F.lit(0)).cast("long").alias("clv_count"),
        "clv_mean",
        "clv_min",
        "clv_max",
        "clv_sum",
        "frequency_mean",
        "monetary_avg_mean",
        F.when(total != 0, F.lit(100.0) * F.col("clv_sum") / total).alias("clv_percentage"),
        "_o",
    ).orderBy("_o").drop("_o")


def clv_overview(scored: DataFrame) -> DataFrame:
    """One row: customers, and mean, exact median and total of non-null CLV."""
    spark = scored.sparkSession
    res = exact_quantiles(scored, "clv", [0.5])
    median = res[()]["q"][0] if res else None
    stats = scored.agg(
        F.count(F.lit(1)).alias("customers"),
        exact_avg("clv").alias("clv_mean"),
        exact_sum("clv").alias("clv_total"),
    )
    med = spark.createDataFrame([(median,)], "clv_median double")
    return stats.crossJoin(med).select("customers", "clv_mean", "clv_median", "clv_total")


def segment_performance(scored: DataFrame) -> DataFrame:
    """Per segment: CLV count, mean and sum, mean frequency and mean spend, two decimals."""
    return scored.groupBy("Customer_Segment").agg(
        F.count("clv").alias("clv_count"),
        round_half_even_2(exact_avg("clv")).alias("clv_mean"),
        round_half_even_2(exact_sum("clv")).alias("clv_sum"),
        round_half_even_2(F.avg("frequency")).alias("frequency_mean"),
        round_half_even_2(exact_avg("monetary_avg")).alias("monetary_avg_mean"),
    )


def top_customers_by_clv(scored: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` customers with the highest CLV (ties by id), ranked 1..k.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by one
    merge of at most k rows per partition; the final numbering runs over k rows.
    """
    top = (
        scored.filter(F.col("clv").isNotNull())
        .select("customer_id", "clv", "Customer_Segment")
        .orderBy(F.desc("clv"), F.asc("customer_id"))
        .limit(k)
    )
    w = Window.orderBy(F.desc("clv"), F.asc("customer_id"))
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "customer_id", "clv", "Customer_Segment"
    )


def analysis_report(scored: DataFrame) -> DataFrame:
    """The report's figures as one long table ``(section, segment, metric, value)``."""
    ov = clv_overview(scored)
    overview = ov.select(
        F.lit("overview").alias("section"),
        F.lit(None).cast("string").alias("segment"),
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                    for m in ("customers", "clv_mean", "clv_median", "clv_total")
                ]
            )
        ).alias("_mv"),
    ).select("section", "segment", "_mv.metric", "_mv.value")
    counts = segment_counts(scored).select(
        F.lit("segment_counts").alias("section"),
        F.col("Customer_Segment").alias("segment"),
        F.lit("count").alias("metric"),
        F.col("count").cast("double").alias("value"),
    )
    perf_cols = ("clv_count", "clv_mean", "clv_sum", "frequency_mean", "monetary_avg_mean")
    perf = segment_performance(scored).select(
        F.lit("segment_performance").alias("section"),
        F.col("Customer_Segment").alias("segment"),
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                    for m in perf_cols
                ]
            )
        ).alias("_mv"),
    ).select("section", "segment", "_mv.metric", "_mv.value")
    return overview.unionByName(counts).unionByName(perf)


def clv_by_cohort(scored: DataFrame, clean: DataFrame) -> DataFrame:
    """Customers, mean and total CLV per first-purchase month.

    ``clean`` may still hold purchases of unknown customers, who are not in ``scored``.
    The cohort is the month of the customer's earliest dated clean purchase,
    found by a grouped aggregate (map-side combined) and joined at customer
    grain.
    """
    from tillsight.functions.timecols import month_start

    firsts = (
        clean.filter(F.col("transaction_date").isNotNull() & F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(month_start(F.min("transaction_date")).alias("cohort"))
    )
    return (
        scored.select("customer_id", "clv")
        .join(firsts, on="customer_id", how="inner")
        .groupBy("cohort")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            exact_avg("clv").alias("clv_mean"),
            exact_sum("clv").alias("clv_total"),
        )
    )


def segment_outlook(scored: DataFrame) -> DataFrame:
    """Per RFM segment: customers, mean probability of still buying, and the expected
    purchases and revenue over the coming days, not discounted (sums over the segment).

    Means and sums skip customers whose model inputs failed their checks.
    """
    return scored.groupBy("Customer_Segment").agg(
        F.count(F.lit(1)).alias("customers"),
        exact_avg("p_alive").alias("mean_p_alive"),
        exact_sum("predicted_transactions").alias("expected_purchases"),
        exact_sum("expected_revenue").alias("expected_revenue"),
    )


def clv_by_acquisition_category(scored: DataFrame, clean: DataFrame) -> DataFrame:
    """Customers, mean and total CLV by the category of each customer's first purchase.

    The first purchase is the earliest dated clean row; rows at the same
    instant are ordered by category text (null last).  ``min_by`` over a
    per-customer aggregate keeps this map-side combined, so a customer with
    a third of all rows costs one partial row per task.
    """
    first = (
        clean.filter(F.col("transaction_date").isNotNull() & F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.min_by(
                F.col("category"),
                F.struct(F.col("transaction_date"), F.col("category").isNull(), F.col("category")),
            ).alias("first_category")
        )
    )
    return (
        scored.select("customer_id", "clv")
        .join(first, on="customer_id", how="inner")
        .groupBy("first_category")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            exact_avg("clv").alias("clv_mean"),
            exact_sum("clv").alias("clv_total"),
        )
    )
