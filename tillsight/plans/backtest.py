"""Test the purchase and spend forecasts on the past.

Both models are fitted on purchases before a cutoff, asked what the customers will do
until an end date, and compared with what they did.  Purchases from the cutoff on
never reach the fits or the forecasts.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.money import decimal_to_double
from tillsight.functions.timecols import ntz_literal
from tillsight.operators import fitting, reports, rfm, valuation


def forecast_backtest(
    purchases: DataFrame, customers: DataFrame, cutoff: dt.datetime, end: dt.datetime, penalizer: float = 0.0
) -> DataFrame:
    """Actual and expected purchases and revenue by number of purchases before the cutoff.

    ``purchases`` are distinct rows; customers that are not in ``customers`` are dropped.
    Compared are the customers who pass the input checks of both models; those who
    bought nothing more count with 0.
    """
    if end <= cutoff:
        raise ValueError(f"the forecast must end after its cutoff: {cutoff} to {end}")
    when = F.col("transaction_date")
    before = purchases.filter(when < ntz_literal(cutoff))
    after = purchases.filter((when >= ntz_literal(cutoff)) & (when < ntz_literal(end)))

    known = valuation.with_model_inputs(rfm.rfm_metrics(before, cutoff, customers)).persist(StorageLevel.MEMORY_AND_DISK)
    bg_fit, gg_fit = fitting.fit_models(known, penalizer)
    bg, gg = valuation.fitted_params(bg_fit, gg_fit)
    days = (end - cutoff) / dt.timedelta(days=1)
    expected = known.filter("bgnbd_ok and gamma_gamma_ok").select(
        "customer_id",
        F.col("frequency").alias("purchases_before"),
        valuation.predicted_transactions_col(bg, days).alias("expected_purchases"),
        valuation.expected_order_value_col(gg).alias("order_value"),
    )
    actual = rfm.customer_totals(after).select(
        "customer_id", F.col("frequency").alias("actual_purchases"), F.col("cents_total").alias("actual_revenue")
    )
    return (
        expected.withColumn("expected_revenue", F.col("expected_purchases") * F.col("order_value"))
        .join(actual, on="customer_id", how="left")
        .groupBy("purchases_before")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.coalesce(F.sum("actual_purchases"), F.lit(0)).cast("long").alias("actual_purchases"),
            reports.exact_sum("expected_purchases").alias("expected_purchases"),
            F.coalesce(decimal_to_double(F.sum("actual_revenue")), F.lit(0.0)).alias("actual_revenue"),
            reports.exact_sum("expected_revenue").alias("expected_revenue"),
        )
    )
