"""Incremental and streaming jobs: reruns, replays and restarts change nothing."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tillsight.operators import cleaning
from tillsight.plans import incremental
from tillsight.plans.store import KeyedStore
from tillsight.streaming import arrivals
from tillsight.streaming import jobs as streams

D = dt.datetime


@pytest.fixture
def tables(spark):
    # Made-up purchases over four arrival days, with a replayed row, a late
    # row, an unknown customer, a NaN amount and a null date.
    rows = [
        (1, D(2024, 1, 1, 10), 10.0, "Food", D(2024, 1, 1, 11)),
        (1, D(2024, 1, 1, 10), 10.0, "Food", D(2024, 1, 1, 11)),
        (2, D(2024, 1, 1, 12), 20.5, "Home", D(2024, 1, 2, 9)),
        (1, D(2023, 12, 20, 9), 5.25, "Food", D(2024, 1, 3, 8)),
        (3, D(2024, 1, 3, 7), float("nan"), "Other", D(2024, 1, 3, 9)),
        (9, D(2024, 1, 3, 7), 99.0, "Other", D(2024, 1, 3, 9)),
        (2, None, 7.0, "Home", D(2024, 1, 4, 9)),
        (3, D(2024, 1, 4, 8), 1.0, None, D(2024, 1, 4, 9)),
    ]
    purchases = spark.createDataFrame(
        rows,
        "customer_id long, transaction_date timestamp_ntz, amount double, category string, ingested_at timestamp_ntz",
    )
    customers = spark.createDataFrame(
        [(i, D(2023, 1, 1), None, None, None) for i in (1, 2, 2, 3)],
        "customer_id long, first_purchase timestamp_ntz, age double, gender string, income_segment string",
    )
    return purchases, customers


def _expected(purchases, customers):
    clean = cleaning.clean_purchases(purchases, customers)
    return incremental.summary_view(incremental.partial_totals(clean))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_daily_merges_equal_the_whole_summary(spark, tables):
    purchases, customers = tables
    store = incremental.summary_store(spark, tempfile.mkdtemp(prefix="store-"))
    days = [dt.date(2024, 1, d) for d in (1, 2, 3, 4)]
    for day in days:
        incremental.merge_day(store, purchases, customers, day)
    expected = _rows(_expected(purchases, customers))
    assert _rows(incremental.summary_view(store.table())) == expected
    version = store.latest()
    incremental.merge_day(store, purchases, customers, days[1])
    assert store.latest() == version


def test_days_merged_late_and_out_of_order(spark, tables):
    purchases, customers = tables
    store = incremental.summary_store(spark, tempfile.mkdtemp(prefix="store-"))
    for day in (dt.date(2024, 1, 4), dt.date(2024, 1, 2)):
        incremental.merge_day(store, purchases, customers, day)
    incremental.catch_up(store, purchases, customers, days_per_commit=1)
    assert _rows(incremental.summary_view(store.table())) == _rows(_expected(purchases, customers))


def test_half_written_version_is_ignored(spark, tables):
    purchases, customers = tables
    path = tempfile.mkdtemp(prefix="store-")
    store = incremental.summary_store(spark, path)
    incremental.merge_day(store, purchases, customers, dt.date(2024, 1, 1))
    # A stop after writing the next version's data but before its token file.
    spark.createDataFrame([(1, None, None, 99, None, 0)], incremental.SUMMARY_SCHEMA).write.parquet(
        os.path.join(path, "v=1", "data")
    )
    assert store.latest() == 0
    incremental.catch_up(store, purchases, customers)
    assert _rows(incremental.summary_view(store.table())) == _rows(_expected(purchases, customers))


def test_replayed_micro_batch_is_not_counted_twice(spark, tables):
    purchases, customers = tables
    store = incremental.summary_store(spark, tempfile.mkdtemp(prefix="store-"))

    merge = streams._merge_into(store, lambda batch: incremental.partial_totals(batch, customers))
    batch = cleaning.dedup_rows(cleaning.with_nan_amounts_as_null(purchases))
    merge(batch, 0)
    merge(batch, 0)
    assert _rows(incremental.summary_view(store.table())) == _rows(_expected(purchases, customers))


def test_stream_restart_picks_up_new_files_only(spark, tables):
    purchases, customers = tables
    out = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(out, "landing")
    early = purchases.filter(F.col("ingested_at") < D(2024, 1, 3))
    late = purchases.filter(F.col("ingested_at") >= D(2024, 1, 3))
    # Each drop lands as one file, in arrival order.
    early.coalesce(1).write.parquet(os.path.join(landing, "arrivals-000000"))
    q, store = streams.rfm_state(spark, arrivals.read_arrivals(spark, os.path.join(landing, "arrivals-*")), customers, out)
    q.awaitTermination()
    late.coalesce(1).write.parquet(os.path.join(landing, "arrivals-000001"))
    q, store = streams.rfm_state(spark, arrivals.read_arrivals(spark, os.path.join(landing, "arrivals-*")), customers, out)
    q.awaitTermination()
    assert _rows(streams.rfm_state_view(store)) == _rows(_expected(purchases, customers))


def test_a_file_that_lands_days_late_is_counted_once(spark, tables, tmp_path):
    purchases, customers = tables
    landing = str(tmp_path / "landing")
    first = F.col("ingested_at") < D(2024, 1, 3)
    # The newest arrivals land first, then those of two and three days before, and these once more.
    for i, part in enumerate([purchases.filter(~first), purchases.filter(first), purchases.filter(first)]):
        part.coalesce(1).write.parquet(f"{landing}/arrivals-{i:06d}")
        stream = arrivals.read_arrivals(spark, f"{landing}/arrivals-*")
        q, summary = streams.rfm_state(spark, stream, customers, str(tmp_path / "rfm"))
        q.awaitTermination()
        q, daily = streams.daily_revenue(spark, stream, str(tmp_path / "daily"))
        q.awaitTermination()
    assert _rows(streams.rfm_state_view(summary)) == _rows(_expected(purchases, customers))
    dated = purchases.filter("transaction_date is not null").distinct()
    assert daily.table().agg(F.sum("rows")).first()[0] == dated.count()


def _scanned(rows):
    """How many rows a query without shuffles takes from its files."""
    plan = rows._jdf.queryExecution().executedPlan()
    plan.execute().count()
    return plan.collectLeaves().head().metrics().apply("numOutputRows").value()


def test_only_the_log_of_a_batchs_own_days_is_read(spark, tables, tmp_path):
    purchases, _customers = tables
    log = streams.ArrivalLog(spark, str(tmp_path / "counted"))
    for batch, day in enumerate((1, 2, 3, 4)):
        arrived = purchases.filter(F.to_date("ingested_at") == dt.date(2024, 1, day)).coalesce(1)
        assert log.first_seen(arrived, batch).count() == arrived.distinct().count()
        log.release()
    assert _scanned(log.earlier(9, D(2024, 1, 5), D(2024, 1, 6))) == 0
    third = log.earlier(9, D(2024, 1, 3), D(2024, 1, 3, 23))
    assert _scanned(third) == third.count() == 3


def test_arrivals_in_order_are_not_joined_with_the_log(spark, tables, tmp_path):
    purchases, _customers = tables
    log = streams.ArrivalLog(spark, str(tmp_path / "counted"))
    first = F.col("ingested_at") < D(2024, 1, 3)
    # In order, then everything once more: only the last needs the comparison.
    for batch, (rows, new, held) in enumerate([(first, 2, 1), (~first, 5, 1), (F.lit(True), 0, 2)]):
        assert log.first_seen(purchases.filter(rows), batch).count() == new
        assert len(log.held) == held
        log.release()


def test_a_log_without_days_still_counts(spark, tables, tmp_path):
    purchases, _customers = tables
    log = streams.ArrivalLog(spark, str(tmp_path / "counted"))
    log.first_seen(purchases, 0)
    log.release()
    older = streams.ArrivalLog(spark, str(tmp_path / "older"))
    spark.read.parquet(f"{log.path}/batch=0").drop("day").write.parquet(f"{older.path}/batch=0")
    assert older.first_seen(purchases, 1).count() == 0


def test_replay_keeps_every_row(spark, tables):
    purchases, _customers = tables
    landing = os.path.join(tempfile.mkdtemp(prefix="replay-"), "landing")
    glob = arrivals.replay_landing(purchases, landing, period="day")
    back = spark.read.parquet(glob)
    assert back.count() == purchases.count()
    assert back.exceptAll(purchases).count() == 0


def test_late_window_revenue_drops_only_rows_behind_the_watermark(spark, tmp_path):
    # Made-up arrivals: three days in order, then a row for the first day that
    # arrives 40 days later, after its window has closed.
    rows = [
        (1, D(2024, 1, 1, 10), 10.0, "Food", D(2024, 1, 1, 11)),
        (2, D(2024, 1, 2, 10), 20.0, "Home", D(2024, 1, 2, 11)),
        (1, D(2024, 1, 20, 10), 5.0, "Food", D(2024, 1, 20, 11)),
        (3, D(2024, 1, 1, 12), 99.0, "Food", D(2024, 2, 10, 11)),
    ]
    schema = "customer_id long, transaction_date timestamp_ntz, amount double, category string, ingested_at timestamp_ntz"
    landing = str(tmp_path / "landing")
    for i, row in enumerate(rows):
        spark.createDataFrame([row], schema).coalesce(1).write.parquet(f"{landing}/arrivals-{i:06d}")
    q, store = streams.late_window_revenue(spark, arrivals.read_arrivals(spark, f"{landing}/arrivals-*"), str(tmp_path / "out"))
    q.awaitTermination()
    got = {r.day: (r.purchases, r.revenue) for r in streams.late_window_view(store).collect()}
    assert got == {
        dt.date(2024, 1, 1): (1, 10.0),
        dt.date(2024, 1, 2): (1, 20.0),
        dt.date(2024, 1, 20): (1, 5.0),
    }


def test_many_small_merges_leave_few_parts_and_the_same_table(spark, tmp_path):
    store = KeyedStore(
        spark, str(tmp_path / "store"), "k long, n long", lambda rows: rows.groupBy("k").agg(F.sum("n").alias("n"))
    )
    large = spark.range(1000).selectExpr("id as k", "1L as n")
    store.merge(["all"], lambda _new: large)
    first = store.parts()
    for i in range(12):
        store.merge([f"batch={i}"], lambda _new: large.where(f"k = {i % 3}"))
        store.merge([f"batch={i}"], lambda _new: large)
    assert store.merged() == {"all", *(f"batch={i}" for i in range(12))}
    # The large part was never written again, and the small ones were folded.
    assert store.parts()[-1] == first[0] and len(store.parts()) <= 3
    rows = {r.k: r.n for r in store.table().collect()}
    assert len(rows) == 1000 and [rows[k] for k in range(4)] == [5, 5, 5, 1]
