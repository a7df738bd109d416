"""Small hand-built tables with known answers, including dirty and edge rows."""

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from tillsight.operators import cleaning, reports, rfm

D = dt.datetime


def _purchases(spark, rows):
    return spark.createDataFrame(
        rows,
        "customer_id long, transaction_date timestamp_ntz, amount double, category string, ingested_at timestamp_ntz",
    )


def _customers(spark, ids):
    return spark.createDataFrame(
        [(i, D(2023, 1, 1), None, None, None) for i in ids],
        "customer_id long, first_purchase timestamp_ntz, age double, gender string, income_segment string",
    )


@pytest.fixture
def sample(spark):
    """Six purchases of three customers, amounts as whole numbers."""
    rows = [
        (1, D(2024, 1, 1), 100.0, None, D(2024, 1, 1, 1)),
        (1, D(2024, 1, 15), 200.0, None, D(2024, 1, 15, 1)),
        (2, D(2024, 1, 20), 150.0, None, D(2024, 1, 20, 1)),
        (3, D(2024, 1, 1), 300.0, None, D(2024, 1, 1, 1)),
        (3, D(2024, 1, 10), 400.0, None, D(2024, 1, 10, 1)),
        (3, D(2024, 2, 1), 500.0, None, D(2024, 2, 1, 1)),
    ]
    return cleaning.clean_purchases(_purchases(spark, rows), _customers(spark, [1, 2, 3]))


def _by_id(df, cols):
    return {r["customer_id"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_sample_metrics_and_fixed_scores(sample):
    m = rfm.rfm_metrics(sample, "2024-02-15")
    got = _by_id(m, ["recency", "frequency", "monetary_sum", "monetary_avg", "T"])
    assert got == {1: (31, 2, 300.0, 150.0, 45), 2: (26, 1, 150.0, 150.0, 26), 3: (14, 3, 1200.0, 400.0, 45)}
    scored = rfm.rfm_segments(rfm.rfm_fixed_scores(m))
    assert _by_id(scored, ["RFM_Score", "Customer_Segment"]) == {
        1: ("212", "Average Customers"),
        2: ("312", "Average Customers"),
        3: ("323", "Average Customers"),
    }


def test_sample_quartile_scores_at_default_date(sample):
    m = rfm.rfm_metrics(sample)
    seg = rfm.segment_customers(m)
    got = _by_id(seg, ["recency", "T", "RFM_Score", "Customer_Segment"])
    assert got == {
        1: (18, 32, "121", "Lost Customers"),
        2: (13, 13, "311", "Average Customers"),
        3: (1, 32, "444", "Best Customers"),
    }


def test_dirty_rows_are_cleaned(spark):
    # Made-up dirty rows: an exact repeat, a category variant, a null amount,
    # an unknown customer, a null customer, and a repeated customer record.
    t = D(2024, 1, 1, 23)
    rows = [
        (1, t, 10.0, "Food", D(2024, 1, 2)),
        (1, t, 10.0, "Food", D(2024, 1, 2)),
        (1, t, 10.0, "Home", D(2024, 1, 2)),
        (2, D(2024, 1, 3, 1), None, "Food", D(2024, 1, 3, 2)),
        (9, D(2024, 1, 2), 30.0, "Food", D(2024, 1, 2, 1)),
        (None, D(2024, 1, 2), 40.0, "Food", D(2024, 1, 2, 1)),
        (2, D(2024, 1, 3, 1), float("nan"), "Food", D(2024, 1, 3, 2)),
    ]
    clean = cleaning.clean_purchases(_purchases(spark, rows), _customers(spark, [1, 2, 2, 3]))
    assert clean.count() == 3
    assert rfm.analysis_date(clean).first().as_of == D(2024, 1, 4, 1)
    got = _by_id(rfm.rfm_metrics(clean), ["recency", "frequency", "monetary_sum", "monetary_avg"])
    assert got == {1: (2, 2, 20.0, 10.0), 2: (1, 1, 0.0, None)}


def test_fixed_break_points(spark):
    rec = [0, 1, 7, 8, 30, 31, 90, 91]
    freq = [0, 1, 2, 3, 5, 6, 10, 11]
    mon = [0.0, 0.01, 100.0, 100.01, 250.0, 250.01, 500.0, 500.01]
    df = spark.createDataFrame(
        [(i, r, f, 0.0, m, 0) for i, (r, f, m) in enumerate(zip(rec, freq, mon))],
        "customer_id long, recency long, frequency long, monetary_sum double, monetary_avg double, T long",
    )
    got = rfm.rfm_fixed_scores(df).orderBy("customer_id").collect()
    assert [r.R_score for r in got] == [None, 4, 4, 3, 3, 2, 2, 1]
    assert [r.F_score for r in got] == [None, 1, 1, 2, 2, 3, 3, 4]
    assert [r.M_score for r in got] == [None, 1, 1, 2, 2, 3, 3, 4]
    assert got[0].RFM_Score is None


def test_segment_rules_over_all_score_triples(spark):
    triples = list(itertools.product([1, 2, 3, 4], repeat=3))
    df = spark.createDataFrame(triples, "R_score int, F_score int, M_score int").withColumn(
        "RFM_Score", F.concat_ws("", "R_score", "F_score", "M_score")
    )
    counts = {r[0]: r[1] for r in rfm.rfm_segments(df).groupBy("Customer_Segment").count().collect()}
    assert counts == {
        "Best Customers": 4,
        "Recent Customers": 12,
        "Loyal Customers": 12,
        "Big Spenders": 9,
        "Lost Customers": 9,
        "Average Customers": 18,
    }


@pytest.fixture
def eight(spark):
    vals = [10, 20, 30, 40, 50, 60, 70, 200]
    return spark.createDataFrame(
        [(i, float(v), 1, 1.0, "Average Customers", "all") for i, v in enumerate(vals)],
        "customer_id long, clv double, frequency long, monetary_avg double, Customer_Segment string, g string",
    )


def test_clv_overview_tiers_and_shares(eight):
    ov = reports.clv_overview(eight).first()
    assert (ov.customers, ov.clv_mean, ov.clv_median, ov.clv_total) == (8, 60.0, 45.0, 480.0)
    tiered = reports.clv_tiers(eight)
    summary = {r.clv_segment: r for r in reports.clv_tier_summary(tiered).collect()}
    assert [summary[t].clv_count for t in reports.CLV_TIERS] == [2, 2, 2, 2]
    assert [summary[t].clv_sum for t in reports.CLV_TIERS] == [30.0, 70.0, 110.0, 270.0]
    shares = [round(summary[t].clv_percentage, 2) for t in reports.CLV_TIERS]
    assert shares == [6.25, 14.58, 22.92, 56.25]


def test_empty_tier_still_reported(spark):
    df = spark.createDataFrame([(1, 5.0, 1, 1.0)], "customer_id long, clv double, frequency long, monetary_avg double")
    summary = {r.clv_segment: r for r in reports.clv_tier_summary(reports.clv_tiers(df)).collect()}
    assert summary["Low Value"].clv_count == 1
    assert summary["Top Value"].clv_count == 0 and summary["Top Value"].clv_sum is None


def test_quartiles_share_bucket_for_ties(spark):
    # Heavy ties: equal values must share a score whatever the edges are.
    df = spark.createDataFrame(
        [(i, 5, v, 0.0, 1.0, 10) for i, v in enumerate([1] * 7 + [2, 3, 9])],
        "customer_id long, recency long, frequency long, monetary_sum double, monetary_avg double, T long",
    )
    scored = rfm.rfm_quartile_scores(df).collect()
    by_value = {}
    for r in scored:
        by_value.setdefault(r.frequency, set()).add(r.F_score)
    assert all(len(s) == 1 for s in by_value.values())


def test_duplicate_edges_can_be_refused(sample):
    m = rfm.rfm_metrics(sample)
    with pytest.raises(ValueError):
        rfm.rfm_quartile_scores(m, duplicate_edges=rfm.RAISE)
    assert rfm.rfm_quartile_scores(m).count() == 3


def test_approximate_monthly_buyers_exact_for_small_months(spark, sf001):
    from tillsight.operators import activity
    from tillsight.plans import jobs

    clean = jobs.clean_purchases_of(spark, sf001)
    exact = {r.month: r.active_customers for r in activity.monthly_active_customers(clean).collect()}
    approx = {r.month: r.active_customers for r in activity.monthly_active_customers(clean, approximate=True).collect()}
    assert exact.keys() == approx.keys()
    for month, n in exact.items():
        if n <= 1000:
            assert approx[month] == n
        else:
            assert abs(approx[month] - n) <= 0.05 * n


def test_model_input_modes(sample):
    from tillsight.operators import valuation

    m = rfm.rfm_metrics(sample, "2024-02-15")
    paper = _by_id(valuation.model_inputs(m), ["x", "tx", "T", "n", "m", "bgnbd_ok", "gamma_gamma_ok"])
    assert paper == {
        1: (1, 14, 45, 2, 150.0, True, True),
        2: (0, 0, 26, 1, 150.0, True, True),
        3: (2, 31, 45, 3, 400.0, True, True),
    }
    literal = _by_id(valuation.model_inputs(m, valuation.LITERAL), ["x", "tx", "bgnbd_ok"])
    # Raw columns: x = frequency, tx = recency; customer 2 then has x > 0 and tx <= T.
    assert literal == {1: (2, 31, True), 2: (1, 26, True), 3: (3, 14, True)}
