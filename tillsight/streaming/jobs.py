"""Structured Streaming jobs over the purchase stream.

Every job reads the purchase stream in arrival order with a static customer
table beside it, and keeps its result in a ``KeyedStore``:

* Spark's checkpoint folder records which files each micro-batch read, so a
  restarted query neither skips nor rereads input;
* ``foreachBatch`` merges each micro-batch into the store under the token
  ``batch=<id>``; a batch that Spark replays after a stop finds its token
  already recorded and changes nothing.

Exact repeats of a row matter only to the jobs that add amounts up.  These keep an
``ArrivalLog`` of the rows counted so far.  There is no watermark, so a file may land
any time late and none of its rows is lost.

All results stay correct with late rows: the stores hold additive totals
(or sets) that late rows update, and views derived from them (the cohort of
a customer) are recomputed from the stored state.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillsight.functions.money import nan_to_null, to_cents
from tillsight.functions.timecols import month_start, ntz_literal
from tillsight.operators import cleaning, cohorts
from tillsight.plans import incremental
from tillsight.plans.store import KeyedStore
from tillsight.sources.tables import folder_exists


def _token(batch_id: int) -> str:
    return f"batch={batch_id}"


class ArrivalLog:
    """Fingerprints of the rows counted so far, to count exact repeats once.

    Repeats of a row agree in ``ingested_at``, so a micro-batch is compared only with the rows
    that arrived in its own span of time.  Each micro-batch writes one folder, sorted
    by arrival, and Parquet's statistics of the arrival day let a reader skip all others
    (Spark does not compare TIMESTAMP_NTZ columns with them).  Nothing is kept
    in memory or in Spark's state between micro-batches.
    """

    SCHEMA = "ingested_at timestamp_ntz, h1 long, h2 int, day date, batch long"

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.held: list[DataFrame] = []

    def _hold(self, rows: DataFrame) -> DataFrame:
        self.held.append(rows.persist())
        return rows

    def release(self) -> None:
        """Free the cached rows of the last micro-batch."""
        while self.held:
            self.held.pop().unpersist()

    def earlier(self, batch_id: int, start: dt.datetime, end: dt.datetime) -> DataFrame:
        """What the micro-batches before ``batch_id`` logged of the arrivals from ``start`` to ``end``."""
        # Logs written before the day was kept have none, and are read whole.
        on_these_days = F.col("day").isNull() | F.col("day").between(F.lit(start.date()), F.lit(end.date()))
        return (
            self.spark.read.schema(self.SCHEMA)
            .parquet(self.path)
            .filter((F.col("batch") < batch_id) & on_these_days)
            .filter(F.col("ingested_at").between(ntz_literal(start), ntz_literal(end)))
            .select("ingested_at", "h1", "h2")
        )

    def first_seen(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """The distinct ``rows`` that no earlier micro-batch held; they are logged under ``batch_id``.

        A batch that Spark replays is compared with the batches before it, never with
        its own log, and so gives the same rows again.
        """
        columns = rows.columns
        # Two hashes of 64 and 32 bits: rows of one instant do not meet by chance.
        marked = rows.dropDuplicates().withColumns({"h1": F.xxhash64(*columns), "h2": F.hash(*columns)})
        marked = self._hold(marked)
        span = marked.agg(F.min("ingested_at"), F.max("ingested_at")).first()
        own = f"{self.path}/batch={batch_id}"
        fresh = marked
        if span[0] is not None and folder_exists(self.spark, self.path):
            earlier = self.earlier(batch_id, *span)
            # New arrivals that come in order meet no logged row, and need no join.
            if earlier.limit(1).count():
                fresh = self._hold(marked.join(earlier, ["ingested_at", "h1", "h2"], "left_anti"))
        # A replayed batch logs its rows twice, which changes no comparison.
        logged = fresh.select("ingested_at", "h1", "h2", F.to_date("ingested_at").alias("day"))
        logged.sortWithinPartitions("ingested_at").write.mode("append").parquet(own)
        return fresh.select(*columns)


def _start(stream: DataFrame, merge, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _merge_into(store: KeyedStore, totals, log: ArrivalLog | None = None):
    """A micro-batch function that merges ``totals(batch)``; with ``log`` without exact repeats."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        store.merge([_token(batch_id)], lambda _new: totals(log.first_seen(batch, batch_id) if log else batch))
        if log:
            log.release()

    return merge


# ------------------------------------------------------------ per-customer summary


def rfm_state(
    spark: SparkSession, stream: DataFrame, customers: DataFrame, out: str, **kw
) -> tuple[StreamingQuery, KeyedStore]:
    """Live per-customer summary (first/last purchase, rows, exact spend), late rows included."""
    store = incremental.summary_store(spark, os.path.join(out, "store"))
    log = ArrivalLog(spark, os.path.join(out, "counted"))
    merge = _merge_into(store, lambda batch: incremental.partial_totals(batch, customers), log)
    return _start(cleaning.with_nan_amounts_as_null(stream), merge, os.path.join(out, "checkpoint"), **kw), store


def rfm_state_view(store: KeyedStore) -> DataFrame:
    return incremental.summary_view(store.table())


# ------------------------------------------------------------ first purchases

FIRSTS_SCHEMA = "customer_id long, first_purchase_at timestamp_ntz, first_seen_at timestamp_ntz"


def first_purchases(
    spark: SparkSession, stream: DataFrame, customers: DataFrame, out: str, **kw
) -> tuple[StreamingQuery, KeyedStore]:
    """Each customer's earliest purchase time and earliest arrival; late rows can move the first."""

    def earliest(rows: DataFrame) -> DataFrame:
        return rows.groupBy("customer_id").agg(
            F.min("first_purchase_at").alias("first_purchase_at"), F.min("first_seen_at").alias("first_seen_at")
        )

    store = KeyedStore(spark, os.path.join(out, "store"), FIRSTS_SCHEMA, earliest)

    def firsts(batch: DataFrame) -> DataFrame:
        rows = batch.filter(F.col("customer_id").isNotNull()).select(
            "customer_id", F.col("transaction_date").alias("first_purchase_at"), F.col("ingested_at").alias("first_seen_at")
        )
        return cleaning.known_customer_rows(earliest(rows), customers)

    return _start(stream, _merge_into(store, firsts), os.path.join(out, "checkpoint"), **kw), store


# ------------------------------------------------------------ cohort activity

PAIRS_SCHEMA = "customer_id long, purchase_month date"


def cohort_activity(
    spark: SparkSession, stream: DataFrame, customers: DataFrame, out: str, **kw
) -> tuple[StreamingQuery, KeyedStore]:
    """Stored set of (customer, active month) pairs from the stream; see ``cohort_activity_view``."""
    store = KeyedStore(spark, os.path.join(out, "store"), PAIRS_SCHEMA, DataFrame.distinct)

    def pairs(batch: DataFrame) -> DataFrame:
        dated = batch.filter(F.col("transaction_date").isNotNull())
        months = dated.select("customer_id", month_start("transaction_date").alias("purchase_month")).distinct()
        return cleaning.known_customer_rows(months, customers)

    return _start(stream, _merge_into(store, pairs), os.path.join(out, "checkpoint"), **kw), store


def cohort_activity_view(store: KeyedStore) -> DataFrame:
    """Cohort x month active customers from the stored pairs; a late first purchase
    moves the customer's cohort in every row because the cohort is recomputed here."""
    cm = cohorts.with_cohort(store.table())
    return cm.groupBy("cohort", "purchase_month", "period_number").agg(
        F.count(F.lit(1)).alias("customers")
    )


# ------------------------------------------------------------ daily revenue

DAILY_SCHEMA = "day date, customer_id long, rows long, cents decimal(38,2)"


def daily_revenue(
    spark: SparkSession, stream: DataFrame, out: str, **kw
) -> tuple[StreamingQuery, KeyedStore]:
    """Per event day and buyer: rows and exact cents, kept so that distinct buyers stay exact."""

    def fold(rows: DataFrame) -> DataFrame:
        return rows.groupBy("day", "customer_id").agg(
            F.sum("rows").alias("rows"), F.sum("cents").cast("decimal(38,2)").alias("cents")
        )

    store = KeyedStore(spark, os.path.join(out, "store"), DAILY_SCHEMA, fold)

    def totals(batch: DataFrame) -> DataFrame:
        return (
            batch.filter(F.col("transaction_date").isNotNull())
            .groupBy(F.to_date("transaction_date").alias("day"), "customer_id")
            .agg(
                F.count(F.lit(1)).alias("rows"),
                F.coalesce(F.sum(to_cents(nan_to_null("amount"))), F.lit(0)).cast("decimal(38,2)").alias("cents"),
            )
        )

    merge = _merge_into(store, totals, ArrivalLog(spark, os.path.join(out, "counted")))
    return _start(stream, merge, os.path.join(out, "checkpoint"), **kw), store


def daily_revenue_view(store: KeyedStore) -> DataFrame:
    return store.table().groupBy("day").agg(
        F.sum("rows").cast("long").alias("purchases"),
        F.count("customer_id").alias("buyers"),
        F.sum("cents").cast("double").alias("revenue"),
    )


# ------------------------------------------------------------ validation

VALID_REASONS = ("unknown_customer", "no_date", "no_amount")


def purchase_validation(
    spark: SparkSession, stream: DataFrame, customers: DataFrame, out: str, **kw
) -> StreamingQuery:
    """Split every arriving row into ``valid/`` or ``quarantine/`` (with its first failing reason).

    Each micro-batch overwrites its own ``batch=<id>`` folder, so a replayed
    batch rewrites the same rows instead of adding them twice.
    """
    # Kept, so that the micro-batches do not group and shuffle the customers again each time.
    ids = customers.select("customer_id").distinct().withColumn("_known", F.lit(True)).persist()

    def write(batch: DataFrame, batch_id: int) -> None:
        flagged = batch.join(ids, on="customer_id", how="left")
        reason = (
            F.when(F.col("customer_id").isNull() | F.col("_known").isNull(), F.lit("unknown_customer"))
            .when(F.col("transaction_date").isNull(), F.lit("no_date"))
            .when(F.col("amount").isNull() | F.isnan("amount"), F.lit("no_amount"))
        )
        tagged = flagged.withColumn("reason", reason).drop("_known").persist()
        cols = ["customer_id", "transaction_date", "amount", "category", "ingested_at"]
        tagged.filter(F.col("reason").isNull()).select(*cols).write.mode("overwrite").option("compression", "zstd").parquet(
            os.path.join(out, "valid", f"batch={batch_id}")
        )
        tagged.filter(F.col("reason").isNotNull()).select(*cols, "reason").write.mode("overwrite").option("compression", "zstd").parquet(
            os.path.join(out, "quarantine", f"batch={batch_id}")
        )
        tagged.unpersist()

    return _start(stream, write, os.path.join(out, "checkpoint"), **kw)


# ------------------------------------------------------------ watermark-closed windows

WINDOWS_SCHEMA = "day date, purchases long, cents decimal(38,2), max_event timestamp_ntz"


def late_window_revenue(
    spark: SparkSession, stream: DataFrame, out: str, lateness_days: int = 3, **kw
) -> tuple[StreamingQuery, KeyedStore]:
    """Daily revenue windows on purchase time, closed by a watermark.

    The watermark is the latest purchase time seen in earlier micro-batches
    minus ``lateness_days``.  A day's window closes once the watermark
    reaches the day's end; rows for a closed window are dropped when they
    arrive, every other row (late or not) updates its day.  The rule is
    applied while merging each micro-batch, so it is exact and repeatable
    after a restart.
    """

    def fold(rows: DataFrame) -> DataFrame:
        return rows.groupBy("day").agg(
            F.sum("purchases").alias("purchases"),
            F.sum("cents").cast("decimal(38,2)").alias("cents"),
            F.max("max_event").alias("max_event"),
        )

    store = KeyedStore(spark, os.path.join(out, "store"), WINDOWS_SCHEMA, fold)
    lateness = F.expr(f"INTERVAL {int(lateness_days)} DAYS")

    def merge(batch: DataFrame, batch_id: int) -> None:
        def build(_new) -> DataFrame:
            latest = store.table().agg(F.max("max_event").alias("m")).first()["m"]
            dated = batch.filter(F.col("transaction_date").isNotNull()).withColumn(
                "day", F.to_date("transaction_date")
            )
            if latest is not None:
                watermark = ntz_literal(latest) - lateness
                window_end = F.col("day").cast("timestamp_ntz") + F.expr("INTERVAL 1 DAY")
                dated = dated.filter(window_end > watermark)
            return dated.groupBy("day").agg(
                F.count(F.lit(1)).alias("purchases"),
                F.coalesce(F.sum(to_cents(nan_to_null("amount"))), F.lit(0).cast("decimal(38,2)"))
                .cast("decimal(38,2)")
                .alias("cents"),
                F.max("transaction_date").alias("max_event"),
            )

        store.merge([_token(batch_id)], build)

    return _start(stream, merge, os.path.join(out, "checkpoint"), **kw), store


def late_window_view(store: KeyedStore) -> DataFrame:
    return store.table().select("day", "purchases", F.col("cents").cast("double").alias("revenue"))
