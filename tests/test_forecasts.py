"""Stored fits, the backtest of forecasts, and scenarios against the jobs they are made of."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tillsight.plans import backtest, jobs, model_fits


def test_new_fits_are_stored_beside_the_earlier_ones(spark, sf0001, tmp_path):
    folder = str(tmp_path / "fits")
    given = {tuple(r) for r in spark.read.parquet(f"{sf0001}/model_fits.parquet").collect()}
    first = {tuple(r) for r in jobs.refresh_model_fits(spark, sf0001, fits_dir=folder).collect()}
    second = {tuple(r) for r in jobs.refresh_model_fits(spark, sf0001, penalizer_coef=0.01, fits_dir=folder).collect()}
    assert given < first < second and len(second) == len(given) + 2
    newest = max(r[0] for r in given)
    (fit,), (penalised,) = first - given, second - first
    assert (fit[0], fit[2], penalised[0], penalised[2]) == (newest + 1, 0.0, newest + 2, 0.01)

    whole_run = jobs.customer_analysis_run(spark, sf0001)
    scored = jobs.score_customers(spark, sf0001, fit_id=fit[0], fits_dir=folder)
    both = scored.alias("a").join(whole_run.alias("b"), "customer_id").select("a.clv", F.col("b.clv").alias("other")).collect()
    assert len(both) == whole_run.count()
    assert [r.clv for r in both] == pytest.approx([r.other for r in both], rel=1e-6, nan_ok=True)


def test_forecasts_do_not_see_later_purchases(spark, sf0001):
    purchases, customers = jobs.purchases_and_customers(spark, sf0001)
    cutoff, end = dt.datetime(2025, 1, 1), dt.datetime(2026, 1, 1)
    whole = {r.purchases_before: r for r in backtest.forecast_backtest(purchases, customers, cutoff, end).collect()}
    past = purchases.where(F.col("transaction_date") < F.lit(cutoff).cast("timestamp_ntz"))
    alone = {r.purchases_before: r for r in backtest.forecast_backtest(past, customers, cutoff, end).collect()}
    assert whole.keys() == alone.keys()
    for n, row in whole.items():
        assert row.customers == alone[n].customers
        assert row.expected_purchases == pytest.approx(alone[n].expected_purchases, rel=1e-6)
        assert (alone[n].actual_purchases, alone[n].actual_revenue) == (0, 0.0)

    # What followed, counted directly for customers with a priced purchase before the cutoff.
    purchases.createOrReplaceTempView("bought")
    customers.createOrReplaceTempView("known")
    actual = spark.sql("""
        with before as (
            select customer_id, count(*) as n, sum(amount) as spent from bought
            where transaction_date < timestamp_ntz'2025-01-01' and customer_id in (select customer_id from known) group by 1
        )
        select n, count(distinct b.customer_id) as customers, count(a.customer_id) as purchases, round(coalesce(sum(a.amount), 0), 2) as revenue
        from before b left join bought a
          on a.customer_id = b.customer_id and a.transaction_date >= timestamp_ntz'2025-01-01' and a.transaction_date < timestamp_ntz'2026-01-01'
        where spent > 0 group by 1
    """).collect()
    # Customers whose only day with purchases has several fail a model's check, so single purchases are compared.
    (ones,) = [r for r in actual if r.n == 1]
    assert (whole[1].customers, whole[1].actual_purchases, round(whole[1].actual_revenue, 2)) == (ones.customers, ones.purchases, ones.revenue)


def test_scenarios_are_the_scored_customers_added_up(spark, sf0001):
    rows = {(r.scenario, r.Customer_Segment): r for r in jobs.scenario_comparison(spark, sf0001).collect()}
    settings = {
        "base": {}, "fixed_scores": {"scoring": "fixed"}, "two_years": {"months": 24, "horizon_days": 720},
        "high_discount": {"discount_rate": 0.02}, "quarter_later": {"as_of": "2026-04-01 00:00:00"},
    }
    assert {name for name, _ in rows} == set(settings)
    for name, changed in settings.items():
        scored = jobs.score_customers(spark, sf0001, **changed).groupBy("Customer_Segment").agg(
            F.count("*").alias("n"), F.sum("predicted_transactions").alias("predicted"), F.sum("clv").alias("clv")
        ).collect()
        assert len(scored) == sum(scenario == name for scenario, _ in rows)
        for r in scored:
            row = rows[name, r.Customer_Segment]
            assert row.customers == r.n
            assert row.predicted_transactions_sum == pytest.approx(r.predicted, rel=1e-9)
            assert row.clv_sum == pytest.approx(r.clv, rel=1e-9)
