"""Jobs with no SQL statement, checked against brute force on collected results."""

import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tillsight.operators import reports
from tillsight.operators import customers as customer_ops
from tillsight.plans import jobs
from tillsight.sources import synthetic, tables

TIERS = ["Low Value", "Medium Value", "High Value", "Top Value"]


@pytest.fixture(scope="module")
def scored(spark, sf001):
    return jobs.score_customers(spark, sf001)


@pytest.fixture(scope="module")
def scored_pd(scored):
    return scored.toPandas()


def _tiers(values: pd.Series) -> pd.Series:
    q1, q2, q3 = np.percentile(values.dropna(), [25, 50, 75], method="linear")
    b = 1 + (values > q1).astype(int) + (values > q2).astype(int) + (values > q3).astype(int)
    return b.map(lambda i: TIERS[i - 1]).where(values.notna(), None)


def test_clv_tiers_match_numpy_quartiles(scored_pd):
    assert (scored_pd["clv_segment"].fillna("-") == _tiers(scored_pd["clv"]).fillna("-")).all()


def test_clv_overview_and_tier_summary(spark, scored, scored_pd):
    clv = scored_pd["clv"].dropna()
    ov = reports.clv_overview(scored).first()
    assert ov.customers == len(scored_pd)
    assert ov.clv_median == pytest.approx(np.median(clv), rel=1e-12)
    assert ov.clv_total == pytest.approx(math.fsum(clv), rel=1e-12)
    summary = {r.clv_segment: r for r in reports.clv_tier_summary(scored).collect()}
    total = math.fsum(clv)
    for tier in TIERS:
        part = scored_pd[scored_pd["clv_segment"] == tier]
        assert summary[tier].clv_count == len(part)
        assert summary[tier].clv_sum == pytest.approx(math.fsum(part["clv"]), rel=1e-12)
        assert summary[tier].clv_percentage == pytest.approx(100 * math.fsum(part["clv"]) / total, rel=1e-9)


def test_top_customers(scored, scored_pd):
    top = reports.top_customers_by_clv(scored, 100).orderBy("rank").toPandas()
    want = scored_pd.dropna(subset=["clv"]).sort_values(["clv", "customer_id"], ascending=[False, True]).head(100)
    assert list(top["customer_id"]) == list(want["customer_id"])
    assert list(top["rank"]) == list(range(1, 101))


def _rank_error(values: np.ndarray, edge: float, p: float) -> float:
    """Smallest distance between the exact quantile rank and any rank the edge can take."""
    s = np.sort(values)
    lo = np.searchsorted(s, edge, side="left")
    hi = np.searchsorted(s, edge, side="right")
    target = (len(s) - 1) * p
    if lo <= target <= max(hi - 1, lo):
        return 0.0
    return min(abs(target - lo), abs(target - max(hi - 1, lo)))


def test_approximate_edges_within_rank_tolerance(spark, sf001):
    from tillsight.operators import rfm

    metrics = jobs.rfm_of(spark, sf001)
    edges = rfm.rfm_edges(metrics, approximate=True, rank_error=0.001)
    pdf = metrics.toPandas()
    for metric, qs in edges.items():
        v = pdf[metric].dropna().to_numpy(dtype=float)
        for p, e in zip((0.25, 0.5, 0.75), qs):
            assert _rank_error(v, e, p) <= 0.001 * len(v) + 1


def test_customer_dedup_and_profile(spark, sf001):
    cust = tables.customers(spark, sf001)
    pdf = cust.toPandas()
    dedup = customer_ops.customer_dedup(cust).toPandas().set_index("customer_id")
    assert len(dedup) == pdf["customer_id"].nunique()
    grouped = pdf.groupby("customer_id")
    assert (dedup["records"] == grouped.size()).all()
    assert (dedup["first_purchase"] == grouped["first_purchase"].min()).all()
    for cid, g in grouped:
        for col in ("age", "gender", "income_segment"):
            vals = set(g[col].dropna()) if g[col].notna().all() else None
            if vals is not None and len(vals) == 1:
                assert dedup.loc[cid, col] == next(iter(vals))
    profile = jobs.customer_profile(spark, sf001).toPandas().set_index("customer_id")
    metrics = jobs.rfm_metrics(spark, sf001).toPandas().set_index("customer_id")
    assert len(profile) == len(dedup)
    buyers = profile.index.isin(metrics.index)
    assert (profile.loc[~buyers, "frequency"] == 0).all()
    assert (profile.loc[~buyers, "monetary_sum"] == 0).all()
    assert (profile.loc[buyers, "frequency"] == metrics.loc[profile.index[buyers], "frequency"]).all()


def test_generator_statistics_and_layout(spark):
    cust = synthetic.generate_customers(spark, 100_000)
    gen = synthetic.generate_transactions(cust)
    eligible = cust.filter(F.col("income_segment").isin("Low", "Medium", "High")).count()
    stats = gen.join(cust.select("customer_id", "first_purchase", "income_segment"), "customer_id").select(
        "amount",
        "category",
        "income_segment",
        (F.unix_micros(F.col("transaction_date").cast("timestamp")) - F.unix_micros(F.col("first_purchase").cast("timestamp")))
        .alias("offset_us"),
    ).toPandas()
    assert len(stats) / eligible == pytest.approx(5.0, abs=0.03)
    assert stats["offset_us"].mean() / 86_400e6 == pytest.approx(30.0, abs=0.5)
    for seg, base in synthetic.BASE_AMOUNT.items():
        assert stats.loc[stats["income_segment"] == seg, "amount"].median() == pytest.approx(base, rel=0.02)
    shares = stats["category"].value_counts(normalize=True)
    for name, share in synthetic.CATEGORY_SHARES:
        assert shares[name] == pytest.approx(share, abs=0.005)
    a = synthetic.generate_transactions(cust.repartition(3))
    b = synthetic.generate_transactions(cust.repartition(11))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_segment_outlook_matches_pandas(spark, sf001, scored_pd):
    alive = jobs.probability_alive(spark, sf001).toPandas()
    merged = scored_pd.merge(alive, on="customer_id").merge(jobs.expected_order_value(spark, sf001).toPandas(), on="customer_id")
    got = {r.Customer_Segment: r for r in jobs.segment_outlook(spark, sf001).collect()}
    for seg, g in merged.groupby("Customer_Segment"):
        r = got[seg]
        assert r.customers == len(g)
        assert r.mean_p_alive == pytest.approx(g["p_alive"].mean(), rel=1e-9)
        assert r.expected_purchases == pytest.approx(math.fsum(g["predicted_transactions"].dropna()), rel=1e-9)
        assert r.expected_revenue == pytest.approx(math.fsum((g["predicted_transactions"] * g["expected_order_value"]).dropna()), rel=1e-9)


def test_clv_by_acquisition_category_matches_pandas(spark, sf001, scored_pd):
    clean = jobs.clean_purchases_of(spark, sf001).toPandas()
    dated = clean.dropna(subset=["transaction_date", "customer_id"]).copy()
    dated["_null"] = dated["category"].isna()
    dated = dated.sort_values(["customer_id", "transaction_date", "_null", "category"], na_position="last")
    first = dated.groupby("customer_id").head(1)[["customer_id", "category"]]
    merged = scored_pd.merge(first, on="customer_id")
    got = {r.first_category: r for r in jobs.clv_by_acquisition_category(spark, sf001).collect()}
    want = merged.groupby(merged["category"].fillna("<null>"))
    assert len(got) == want.ngroups
    for cat, g in want:
        r = got[None if cat == "<null>" else cat]
        assert r.customers == len(g)
        assert r.clv_total == pytest.approx(math.fsum(g["clv"].dropna()), rel=1e-9)
