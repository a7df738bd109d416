"""Recency, frequency and monetary metrics, scores and segments.

All per-customer figures come from one grouped aggregate over clean
purchases, which Spark combines map-side before the shuffle: a customer key
holding a third of all rows (the walk-in account) leaves one partial row per
map task, not a third of the data in one reducer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.money import decimal_to_double, exact_mean, to_cents
from tillsight.functions.timecols import add_one_day, elapsed_days, ntz_literal
from tillsight.operators.cleaning import known_customer_rows
from tillsight.operators.quantiles import approx_quantiles, exact_quantiles, quartile_bucket
from tillsight.schemas import RFM_COLUMNS

QUARTILE_PROBS = (0.25, 0.5, 0.75)

# Fixed right-closed break points of the score bands 1..4 (score 1 is lowest).
RECENCY_BREAKS = (7, 30, 90)  # days; (0,7] scores 4, above 90 scores 1
FREQUENCY_BREAKS = (2, 5, 10)  # purchases; (0,2] scores 1, above 10 scores 4
MONETARY_BREAKS = (100, 250, 500)  # mean spend; (0,100] scores 1, above 500 scores 4

# Segment names, in the order the rules are tried.
BEST = "Best Customers"
RECENT = "Recent Customers"
LOYAL = "Loyal Customers"
BIG_SPENDERS = "Big Spenders"
LOST = "Lost Customers"
AVERAGE = "Average Customers"
SEGMENTS = (BEST, RECENT, LOYAL, BIG_SPENDERS, LOST, AVERAGE)
BEST_CODES = ("444", "434", "443", "433")


def customer_totals(clean: DataFrame, customers: DataFrame | None = None) -> DataFrame:
    """Per customer: first and last purchase time, rows, exact cents total, priced rows.

    The building block of every per-customer figure; it is additive, so
    partial totals from separate batches combine with min / max / sum.  With
    ``customers``, ``clean`` may still hold unknown customers: they are dropped
    after grouping.
    """
    totals = (
        clean.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.min("transaction_date").alias("first_purchase_at"),
            F.max("transaction_date").alias("last_purchase_at"),
            F.count(F.lit(1)).alias("frequency"),
            F.coalesce(F.sum(to_cents("amount")), F.lit(0).cast("decimal(30,2)")).alias(
                "cents_total"
            ),
            F.count("amount").alias("priced_rows"),
        )
    )
    return known_customer_rows(totals, customers)


def analysis_date(clean: DataFrame) -> DataFrame:
    """One row: the latest non-null purchase time plus exactly 24 hours (null if none)."""
    return clean.agg(add_one_day(F.max("transaction_date")).alias("as_of"))


def _as_of_column(as_of) -> Column:
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    return ntz_literal(as_of)


def with_as_of(totals: DataFrame, as_of=None) -> DataFrame:
    """Attach the as-of instant as column ``_as_of``.

    The default is one day after the latest purchase in ``totals``; it is a
    one-row aggregate of the customer-grain table joined back as a broadcast
    of exactly one row.
    """
    if as_of is None:
        one = totals.agg(add_one_day(F.max("last_purchase_at")).alias("_as_of"))
        return totals.crossJoin(F.broadcast(one))
    return totals.withColumn("_as_of", _as_of_column(as_of))


def metrics_from_totals(totals: DataFrame, as_of=None) -> DataFrame:
    """The six RFM columns from ``customer_totals`` rows."""
    t = with_as_of(totals, as_of)
    return t.select(
        "customer_id",
        elapsed_days("last_purchase_at", "_as_of").alias("recency"),
        F.col("frequency").cast("long").alias("frequency"),
        decimal_to_double("cents_total").alias("monetary_sum"),
        exact_mean("cents_total", "priced_rows").alias("monetary_avg"),
        elapsed_days("first_purchase_at", "_as_of").alias("T"),
    )


def rfm_metrics(clean: DataFrame, as_of=None, customers: DataFrame | None = None) -> DataFrame:
    """Per customer recency, frequency, spend and age (T) in whole days.

    ``recency`` and ``T`` are floor((as_of - latest / earliest purchase) / 24 h);
    they may be negative when ``as_of`` precedes purchases, and are null when
    all of a customer's dates are null.  ``frequency`` counts every clean row;
    ``monetary_sum`` is the exact sum of amounts in cents (0 when none) and
    ``monetary_avg`` that sum over the priced rows (null when none).
    """
    return metrics_from_totals(customer_totals(clean, customers), as_of)


def customer_age(clean: DataFrame, as_of=None, customers: DataFrame | None = None) -> DataFrame:
    """Per customer the earliest purchase time and T, whole days since it."""
    t = with_as_of(customer_totals(clean, customers), as_of)
    return t.select(
        "customer_id",
        "first_purchase_at",
        elapsed_days("first_purchase_at", "_as_of").alias("T"),
    )


# ---------------------------------------------------------------- scores


def _code(r: Column, f: Column, m: Column) -> Column:
    """Three digits such as ``434``; null when any score is null (unlike concat_ws)."""
    return F.concat(r.cast("string"), f.cast("string"), m.cast("string"))


def rfm_edges(rfm: DataFrame, approximate: bool = False, rank_error: float = 0.001) -> dict:
    """Quartile edges (q1, q2, q3) of recency, frequency and monetary_avg.

    The three metrics are unpivoted into one long column and handled as three
    groups of one quantile job.  Exact by default (two bounded passes, see
    ``quantiles``); with ``approximate`` a single sketch pass whose edges are
    within ``rank_error * n`` ranks of the exact ones.
    """
    metrics = ("recency", "frequency", "monetary_avg")
    long = rfm.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                    for m in metrics
                ]
            )
        ).alias("_mv")
    ).select("_mv.metric", "_mv.value")
    if approximate:
        res = approx_quantiles(long, "value", QUARTILE_PROBS, ["metric"], rank_error=rank_error)
    else:
        res = exact_quantiles(long, "value", QUARTILE_PROBS, ["metric"])
    return {m: (tuple(res[(m,)]["q"]) if (m,) in res else None) for m in metrics}


def _bucket_or_null(metric: str, edges) -> Column:
    if edges is None:
        return F.lit(None).cast("int")
    return quartile_bucket(metric, *edges)


def scores_from_edges(rfm: DataFrame, edges: dict) -> DataFrame:
    """Add R/F/M quartile scores and the RFM code given quartile edges."""
    r = (F.lit(5) - _bucket_or_null("recency", edges["recency"])).cast("int")
    f = _bucket_or_null("frequency", edges["frequency"])
    m = _bucket_or_null("monetary_avg", edges["monetary_avg"])
    return (
        rfm.withColumn("R_score", r)
        .withColumn("F_score", f)
        .withColumn("M_score", m)
        .withColumn("RFM_Score", _code(F.col("R_score"), F.col("F_score"), F.col("M_score")))
    )


KEEP = "keep"
RAISE = "raise"


def rfm_quartile_scores(
    rfm: DataFrame,
    approximate: bool = False,
    rank_error: float = 0.001,
    duplicate_edges: str = KEEP,
) -> DataFrame:
    """Score customers 1-4 by quartile: R reversed on recency, F on frequency, M on mean spend.

    bucket = 1 + [v > q1] + [v > q2] + [v > q3] over linearly interpolated
    quartiles of the non-null values; equal values always share a score.  A
    null value gives a null score.  With ``duplicate_edges="keep"`` (default)
    equal edges are allowed; ``"raise"`` refuses them, as quantile binning
    with unique-edge checks does.
    """
    edges = rfm_edges(rfm, approximate, rank_error)
    if duplicate_edges == RAISE:
        for metric, e in edges.items():
            if e is not None and len(set(e)) < len(e):
                raise ValueError(f"quartile edges of {metric} are not unique: {e}")
    elif duplicate_edges != KEEP:
        raise ValueError(f"unknown duplicate_edges mode {duplicate_edges!r}")
    return scores_from_edges(rfm, edges)


def _fixed_band(c: str, breaks, reverse: bool) -> Column:
    v = F.col(c)
    b1, b2, b3 = breaks
    band = (
        F.when(v.isNull() | (v <= 0), F.lit(None))
        .when(v <= b1, F.lit(1))
        .when(v <= b2, F.lit(2))
        .when(v <= b3, F.lit(3))
        .otherwise(F.lit(4))
    )
    return (F.lit(5) - band).cast("int") if reverse else band.cast("int")


def rfm_fixed_scores(
    rfm: DataFrame,
    recency_breaks=RECENCY_BREAKS,
    frequency_breaks=FREQUENCY_BREAKS,
    monetary_breaks=MONETARY_BREAKS,
) -> DataFrame:
    """Score 1-4 by fixed right-closed break points; 0 or less, or null, scores null."""
    return (
        rfm.withColumn("R_score", _fixed_band("recency", recency_breaks, reverse=True))
        .withColumn("F_score", _fixed_band("frequency", frequency_breaks, reverse=False))
        .withColumn("M_score", _fixed_band("monetary_avg", monetary_breaks, reverse=False))
        .withColumn("RFM_Score", _code(F.col("R_score"), F.col("F_score"), F.col("M_score")))
    )


def segment_of(code: Column, r: Column, f: Column, m: Column) -> Column:
    """The first matching rule's segment; a null score matches no test on it."""
    return (
        F.when(code.isin(*BEST_CODES), F.lit(BEST))
        .when(r == 4, F.lit(RECENT))
        .when(f == 4, F.lit(LOYAL))
        .when(m == 4, F.lit(BIG_SPENDERS))
        .when(r == 1, F.lit(LOST))
        .otherwise(F.lit(AVERAGE))
    )


def rfm_segments(scored: DataFrame) -> DataFrame:
    """Add ``Customer_Segment`` to scored rows."""
    return scored.withColumn(
        "Customer_Segment",
        segment_of(F.col("RFM_Score"), F.col("R_score"), F.col("F_score"), F.col("M_score")),
    )


QUARTILE = "quartile"
FIXED = "fixed"


def segment_customers(rfm: DataFrame, scoring: str = QUARTILE, keep: list[str] | None = None) -> DataFrame:
    """Scores and segments for RFM rows, in the 11-column layout.

    ``scoring`` is ``quartile`` or ``fixed`` (the break points above).  With ``keep`` only
    those columns and the segment are returned.
    """
    if scoring not in (QUARTILE, FIXED):
        raise ValueError(f"unknown scoring {scoring!r}")
    scored = rfm_segments(rfm_quartile_scores(rfm) if scoring == QUARTILE else rfm_fixed_scores(rfm))
    columns = keep if keep is not None else [*RFM_COLUMNS, "R_score", "F_score", "M_score", "RFM_Score"]
    return scored.select(*columns, "Customer_Segment")
