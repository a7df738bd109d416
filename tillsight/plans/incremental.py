"""Daily merge of new arrivals into a stored per-customer purchase summary.

The summary lives in a ``KeyedStore`` keyed by customer id; each merged
arrival day is recorded as a token ``day=YYYY-MM-DD``, so rerunning a merged
day changes nothing, days may be merged late or in any order (the totals are
additive: min, max, sums, counts), and a stopped run resumes from the first
unmerged day.

Exact repeats are replays of the same arrival (equal in all five columns,
so equal ``ingested_at``), so deduplicating within an arrival day is the same
as deduplicating the whole table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.money import decimal_to_double, exact_mean
from tillsight.functions.timecols import ntz_literal
from tillsight.operators import cleaning, rfm
from tillsight.plans.store import KeyedStore

SUMMARY_SCHEMA = (
    "customer_id long, first_purchase_at timestamp_ntz, last_purchase_at timestamp_ntz, "
    "frequency long, cents_total decimal(38,2), priced_rows long"
)


def fold_totals(totals: DataFrame) -> DataFrame:
    """One row per customer from totals of several batches: minima, maxima and sums."""
    return totals.groupBy("customer_id").agg(
        F.min("first_purchase_at").alias("first_purchase_at"),
        F.max("last_purchase_at").alias("last_purchase_at"),
        F.sum("frequency").alias("frequency"),
        F.sum("cents_total").cast("decimal(38,2)").alias("cents_total"),
        F.sum("priced_rows").alias("priced_rows"),
    )


def summary_store(spark: SparkSession, path: str) -> KeyedStore:
    return KeyedStore(spark, path, SUMMARY_SCHEMA, fold_totals)


def partial_totals(purchases: DataFrame, customers: DataFrame | None = None) -> DataFrame:
    """Per-customer additive totals of a batch of distinct purchases, in the store's layout.

    With ``customers``, others are dropped after grouping.
    """
    return rfm.customer_totals(purchases, customers).select(
        "customer_id",
        "first_purchase_at",
        "last_purchase_at",
        F.col("frequency").cast("long").alias("frequency"),
        F.col("cents_total").cast("decimal(38,2)").alias("cents_total"),
        F.col("priced_rows").cast("long").alias("priced_rows"),
    )


def _day_token(day: dt.date) -> str:
    return f"day={day.isoformat()}"


def arrivals_on(purchases: DataFrame, days: list[dt.date]) -> DataFrame:
    """Rows that arrived on ``days``, as ``ingested_at`` ranges.

    Consecutive days collapse into one half-open range, and range predicates
    on the raw column reach the Parquet scan, so a daily run reads only the
    row groups of its days (the landing table is kept in arrival order).
    """
    days = sorted(set(days))
    ranges = []
    for day in days:
        if ranges and ranges[-1][1] == day:
            ranges[-1][1] = day + dt.timedelta(days=1)
        else:
            ranges.append([day, day + dt.timedelta(days=1)])
    cond = None
    for start, end in ranges:
        term = (F.col("ingested_at") >= ntz_literal(start)) & (F.col("ingested_at") < ntz_literal(end))
        cond = term if cond is None else cond | term
    return purchases.filter(cond)


def merge_days(
    store: KeyedStore, purchases: DataFrame, customers: DataFrame, days: list[dt.date]
) -> int | None:
    """Upsert the arrivals of ``days``, skipping days already merged."""

    def build(tokens: list[str]) -> DataFrame:
        todo = [dt.date.fromisoformat(t.split("=", 1)[1]) for t in tokens]
        return partial_totals(cleaning.distinct_purchases(arrivals_on(purchases, todo)), customers)

    return store.merge([_day_token(d) for d in days], build)


def merge_day(store: KeyedStore, purchases: DataFrame, customers: DataFrame, day: dt.date):
    """The daily run: upsert the rows that arrived on ``day``."""
    return merge_days(store, purchases, customers, [day])


def catch_up(
    store: KeyedStore, purchases: DataFrame, customers: DataFrame, days_per_commit: int = 183
) -> int | None:
    """Merge every arrival day not yet in the store, oldest first.

    Each commit covers up to ``days_per_commit`` days (the arrival days are a
    small list bounded by the calendar); a stop between commits resumes from
    the first unmerged day.
    """
    all_days = sorted(
        r["d"] for r in purchases.select(F.to_date("ingested_at").alias("d")).distinct().collect()
    )
    merged = store.merged()
    pending = [d for d in all_days if _day_token(d) not in merged]
    version = store.latest()
    for i in range(0, len(pending), days_per_commit):
        version = merge_days(store, purchases, customers, pending[i : i + days_per_commit])
    return version


def summary_view(table: DataFrame) -> DataFrame:
    """The stored summary in its published columns."""
    return table.select(
        "customer_id",
        "first_purchase_at",
        "last_purchase_at",
        "frequency",
        decimal_to_double("cents_total").alias("monetary_sum"),
        exact_mean("cents_total", "priced_rows").alias("monetary_avg"),
    )
