"""Segment periods: no gaps or overlaps, and together they give the monthly counts."""

import datetime as dt
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from tillsight.operators import rfm
from tillsight.plans import history, jobs


def test_periods_cover_the_monthly_segments(spark, sf0001):
    periods = defaultdict(list)
    for r in jobs.customer_segment_history(spark, sf0001).collect():
        periods[r.customer_id].append((r.valid_from, r.valid_to, r.Customer_Segment))
    for rows in periods.values():
        rows.sort()
        assert rows[-1][1] is None
        for (_, end, segment), (start, _, following) in zip(rows, rows[1:]):
            assert end == start and segment != following

    counts = {(r.month, r.Customer_Segment): r.customers for r in jobs.segment_counts_by_month(spark, sf0001).collect()}
    covered = Counter(
        (month, segment)
        for month in {m for m, _ in counts}
        for rows in periods.values()
        for start, end, segment in rows
        if start <= month and (end is None or month < end)
    )
    assert covered == counts


def test_a_segment_that_comes_back_begins_a_new_period(spark, monkeypatch):
    months = [(f"2024-0{m}-01", 1, s) for m, s in zip(range(1, 8), "AABBAAC")] + [("2024-05-01", 2, "A")]
    table = spark.createDataFrame(months, "month string, customer_id long, Customer_Segment string")
    monkeypatch.setattr(history, "monthly_segments", lambda clean, customers: table)
    rows = sorted(map(tuple, history.segment_periods(None).collect()))
    assert rows == [
        (1, "2024-01-01", "2024-03-01", "A"), (1, "2024-03-01", "2024-05-01", "B"), (1, "2024-05-01", "2024-07-01", "A"),
        (1, "2024-07-01", None, "C"), (2, "2024-05-01", None, "A"),
    ]


def test_only_changes_are_left_to_sort(spark, sf0001):
    clean = jobs.preprocess(spark, sf0001)
    months = history.monthly_segments(clean).select("customer_id", "month", "Customer_Segment", "repeats").collect()
    before, repeats = {}, 0
    for customer, _, segment, repeat in sorted(map(tuple, months)):
        assert not repeat or before[customer] == segment
        before[customer], repeats = segment, repeats + repeat
    assert repeats > len(months) / 2


def test_segments_are_worked_out_once_per_month(spark, sf0001):
    clean = jobs.preprocess(spark, sf0001)
    changes = history.monthly_segments(clean).filter("not repeats")
    plan = changes._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(rfm.BIG_SPENDERS) == 1  # a filter that holds the rules again takes most of the time


def test_months_of_a_span_follow_their_own_edges():
    edges = np.array([[[10.0, 20, 30]] * 3, [[1, 2, 3], [1, 2, 3], [5, 6, 7]], [[np.nan] * 3, [1, 2, 3], [1, 2, 3]]])
    first = dt.date(2024, 1, 1)
    days = (first - history.EPOCH).days
    spans = pa.RecordBatch.from_pydict({
        "customer_id": [7, 8], "valid_from": [first, dt.date(2024, 3, 1)], "valid_to": [dt.date(2024, 3, 1)] * 2,
        "recency": [-days + 5.0, -days - 50.0], "frequency": [3.0, 9.0], "monetary_avg": [2.5, None],
    })
    kinds = np.arange(125, dtype=np.int16).reshape(5, 5, 5)
    rows = pa.Table.from_batches(history._expanded([spans], history._month_number(first), edges, kinds)).to_pylist()
    assert [(r["customer_id"], r["month"].month, r["kind"], r["repeats"]) for r in rows] == [
        (7, 1, 4 * 25 + 3 * 5 + 0, False), (7, 2, 1 * 25 + 3 * 5 + 3, False), (7, 3, 1 * 25 + 1 * 5 + 3, False), (8, 3, 4 * 25 + 4 * 5 + 0, False),
    ]
