"""Segments as of past instants: monthly segment counts and segment migration.

``segments_as_of`` recomputes the segmentation from the purchases before one
instant (quartile edges included).  ``segment_counts_by_month`` needs it for
every month of the span; instead of one job per month it works from running
totals:

1. purchases are reduced to one row per (customer, month) -- map-side, so a
   heavy customer costs one row per month;
2. a window over each customer's months (at most one row per month of the
   span, so the window groups are bounded) turns them into running totals;
3. each running total holds for the month starts up to the customer's next
   active month; the quartile edges of every month are counted from these spans
   (see ``span_quantiles``);
4. with the edges known, the totals are expanded over their month starts once, and
   one aggregate counts the segments.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillsight.functions.money import exact_mean, to_cents
from tillsight.functions.timecols import elapsed_days, month_start, ntz_literal
from tillsight.operators import rfm
from tillsight.operators.cleaning import known_customer_rows
from tillsight.operators.quantiles import interpolate, span_quantiles


def _ts(value) -> dt.datetime:
    if isinstance(value, str):
        return dt.datetime.fromisoformat(value)
    return value


def segments_as_of(clean: DataFrame, as_of, customers: DataFrame | None = None) -> DataFrame:
    """rfm_segments recomputed from the clean purchases dated before ``as_of``."""
    as_of = _ts(as_of)
    before = clean.filter(F.col("transaction_date") < ntz_literal(as_of))
    metrics = rfm.rfm_metrics(before, as_of, customers).persist(StorageLevel.MEMORY_AND_DISK)
    return rfm.segment_customers(metrics)


def segment_migration(
    clean: DataFrame,
    from_as_of="2025-07-01 00:00:00",
    to_as_of="2026-01-01 00:00:00",
    customers: DataFrame | None = None,
) -> DataFrame:
    """Customers moving from each segment at ``from_as_of`` to each segment at ``to_as_of``.

    ``from_segment`` is null for customers not yet seen at ``from_as_of``.
    Both sides have one row per customer, so the join is at customer grain.
    """
    before = segments_as_of(clean, from_as_of, customers).select(
        "customer_id", F.col("Customer_Segment").alias("from_segment")
    )
    after = segments_as_of(clean, to_as_of, customers).select(
        "customer_id", F.col("Customer_Segment").alias("to_segment")
    )
    return (
        after.join(before, on="customer_id", how="full")
        .groupBy("from_segment", "to_segment")
        .agg(F.count(F.lit(1)).alias("customers"))
    )


def running_totals(clean: DataFrame, customers: DataFrame | None = None) -> DataFrame:
    """Every customer's totals up to the end of each month with purchases.

    ``pm`` is that month, ``next_pm`` the customer's next one and ``_end`` the month after
    the latest purchase of all.
    """
    dated = clean.filter(F.col("transaction_date").isNotNull() & F.col("customer_id").isNotNull())
    per_month = dated.groupBy("customer_id", month_start("transaction_date").alias("pm")).agg(
        F.min("transaction_date").alias("m_first"),
        F.max("transaction_date").alias("m_last"),
        F.count(F.lit(1)).alias("m_rows"),
        F.coalesce(F.sum(to_cents("amount")), F.lit(0).cast("decimal(30,2)")).alias("m_cents"),
        F.count("amount").alias("m_priced"),
    )
    per_month = known_customer_rows(per_month, customers)
    w = Window.partitionBy("customer_id").orderBy("pm")
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    last_month = per_month.agg(F.add_months(F.max("pm"), 1).alias("_end"))
    return per_month.select(
        "customer_id",
        "pm",
        F.min("m_first").over(upto).alias("first_at"),
        F.max("m_last").over(upto).alias("last_at"),
        F.sum("m_rows").over(upto).alias("frequency"),
        F.sum("m_cents").over(upto).alias("cents"),
        F.sum("m_priced").over(upto).alias("priced"),
        F.lead("pm").over(w).alias("next_pm"),
    ).crossJoin(F.broadcast(last_month))


METRICS = ("recency", "frequency", "monetary_avg")
EPOCH = dt.date(1970, 1, 1)
ROWS_AT_ONCE = 1 << 18  # customer months that a task holds at once


def monthly_segments(clean: DataFrame, customers: DataFrame | None = None) -> DataFrame:
    """``month, customer_id, Customer_Segment, repeats`` as of every month start, edges recomputed per month.

    Months run from the month after the earliest dated purchase to the month after the
    latest.  A customer appears from the month after its first dated purchase on.
    ``repeats`` tells that no purchase came and the segment is that of the month before.
    """
    spark = clean.sparkSession
    # These totals hold for the month starts after pm up to the next active month.  Recency is
    # kept as of 1970-01-01, which is a whole number of days before every month start.
    spans = running_totals(clean, customers).select(
        "customer_id",
        F.add_months("pm", 1).alias("valid_from"),
        F.coalesce("next_pm", "_end").alias("valid_to"),
        elapsed_days("last_at", ntz_literal(EPOCH)).cast("double").alias("recency"),
        F.col("frequency").cast("double").alias("frequency"),
        exact_mean("cents", "priced").alias("monetary_avg"),
    ).persist(StorageLevel.MEMORY_AND_DISK)
    long = spans.select(
        "valid_from", "valid_to", F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in METRICS]))
    )
    found = span_quantiles(long, rfm.QUARTILE_PROBS)
    if not found:
        return spark.createDataFrame([], "month date, customer_id bigint, Customer_Segment string, repeats boolean")
    first = min(month for _, month in found)
    numbers = {month: _month_number(month) - _month_number(first) for _, month in found}
    # Edges by metric, month and quartile; a metric without values in a month has no edges there.
    edges = np.full((len(METRICS), max(numbers.values()) + 1, 3), np.nan)
    for (metric, month), sides in found.items():
        shift = (month - EPOCH).days if metric == "recency" else 0
        edges[METRICS.index(metric), numbers[month]] = [interpolate(lo + shift, hi + shift, frac) for lo, hi, frac in sides]
    kinds, kind_of = _segment_codes(spark)
    expand = lambda batches: _expanded(batches, _month_number(first), edges, kind_of)
    months = spans.mapInArrow(expand, "month date, customer_id bigint, kind tinyint, repeats boolean")
    return months.select("month", "customer_id", F.array(*map(F.lit, kinds))[F.col("kind")].alias("Customer_Segment"), "repeats")


def _month_number(month: dt.date) -> int:
    """Months since January 1970."""
    return (month.year - 1970) * 12 + month.month - 1


def _segment_codes(spark: SparkSession) -> tuple[list[str], np.ndarray]:
    """All segments, and the place among them for each R, F and M score; score 0 stands for null."""
    score = lambda unit: F.expr(f"cast(nullif(id div {unit} % 5, 0) as int)")
    r, f, m = score(25), score(5), score(1)
    code = F.concat(r.cast("string"), f.cast("string"), m.cast("string"))
    named = dict(map(tuple, spark.range(125).select("id", rfm.segment_of(code, r, f, m)).collect()))
    kinds = sorted(set(named.values()))
    return kinds, np.array([kinds.index(named[i]) for i in range(125)], np.int8).reshape(5, 5, 5)


def _expanded(
    batches: Iterator[pa.RecordBatch], first: int, edges: np.ndarray, kind_of: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """One row per span and month start it holds for, with the segment by that month's ``edges``."""
    starts = (first + np.arange(edges.shape[1])).astype("datetime64[M]").astype("datetime64[D]")
    days = starts.astype(np.int64)
    step = max(1, ROWS_AT_ONCE // len(starts))
    for batch in batches:
        for part in (batch.slice(k, step) for k in range(0, batch.num_rows, step)):
            begin, end = (
                part.column(c).to_numpy(zero_copy_only=False).astype("datetime64[M]").astype(np.int64) - first
                for c in ("valid_from", "valid_to")
            )
            held = end - begin + 1
            heads = np.cumsum(held) - held
            month = np.arange(held.sum()) - np.repeat(heads - begin, held)
            scores = []
            for metric, by_month in zip(METRICS, edges):
                value = np.repeat(part.column(metric).to_numpy(zero_copy_only=False), held)
                if metric == "recency":
                    value = value + days[month]
                above = sum((value > by_month[month, q]).astype(np.int8) for q in range(3))
                score = 4 - above if metric == "recency" else 1 + above
                scores.append(np.where(np.isnan(value) | np.isnan(by_month[month, 0]), 0, score))
            kind = kind_of[tuple(scores)]
            repeats = np.r_[False, kind[1:] == kind[:-1]]
            repeats[heads] = False
            customer = np.repeat(part.column("customer_id").to_numpy(), held)
            yield pa.RecordBatch.from_arrays(
                [pa.array(starts[month]), pa.array(customer), pa.array(kind), pa.array(repeats)],
                ["month", "customer_id", "kind", "repeats"],
            )


def segment_counts_by_month(clean: DataFrame, customers: DataFrame | None = None) -> DataFrame:
    """Customers per RFM segment as of the start of each month, edges recomputed per month."""
    return monthly_segments(clean, customers).groupBy("month", "Customer_Segment").agg(
        F.count(F.lit(1)).alias("customers")
    )


def segment_periods(clean: DataFrame, customers: DataFrame | None = None) -> DataFrame:
    """Every customer's segments as dated periods: ``customer_id, valid_from, valid_to, Customer_Segment``.

    Neighbouring month starts with the same segment become one period, which ends
    where the customer's next one begins; the last has no end.  A segment that comes
    back later begins a new period.  A customer has at most one row per month of the
    span, so the windows are bounded.
    """
    by_month = Window.partitionBy("customer_id").orderBy("month")
    before = F.lag("Customer_Segment").over(by_month)
    months = monthly_segments(clean, customers)
    if "repeats" in months.columns:  # most rows; without them there is far less to sort
        months = months.filter(~F.col("repeats"))
    starts = (
        months
        .withColumn("_before", before)
        .filter(~F.col("_before").eqNullSafe(F.col("Customer_Segment")))
    )
    return starts.select(
        "customer_id",
        F.col("month").alias("valid_from"),
        F.lead("month").over(by_month).alias("valid_to"),
        "Customer_Segment",
    )
