"""Model formulas against published values, brute-force sums and known parameters."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillsight.functions import clv_models, series_kernels
from tillsight.operators import valuation

# Fader, Hardie & Lee's CDNOW estimates (weeks) and their worked example.
CDNOW = dict(r=0.243, alpha=4.414, a=0.793, b=2.426)


def test_expected_purchases_cdnow_example(spark):
    df = spark.createDataFrame([(2.0, 30.43, 38.86), (0.0, 0.0, 38.86), (500.0, 38.8, 38.86)], "x double, tx double, T double")
    native = [r.e for r in df.select(clv_models.expected_purchases(39.0, "x", "tx", "T", **CDNOW).alias("e")).collect()]
    assert native == pytest.approx([1.226028, 0.195098, 342.961904], abs=1e-6)
    kernel = series_kernels.expected_purchases_np(39.0, np.array([2.0, 0, 500]), np.array([30.43, 0, 38.8]), np.array([38.86] * 3), **CDNOW)
    assert list(kernel) == pytest.approx(native, rel=1e-12)


def test_clv_in_days_fixture(spark):
    # Days version of the same estimates with Gamma-Gamma p=6.25, q=3.74, v=15.44.
    bg = valuation.BgNbdParams(0.243, 30.898, 0.793, 2.426)
    gg = valuation.GammaGammaParams(6.25, 3.74, 15.44)
    df = spark.createDataFrame(
        [(1, 2, 213, 272, 2, 22.35), (2, 0, 0, 272, 0, 0.0), (3, 7, 206, 272, 7, 73.74)],
        "customer_id long, x long, tx long, T long, n long, m double",
    ).withColumn("bgnbd_ok", F.lit(True))
    for native in (True, False):
        out = df.select(
            "customer_id",
            valuation.predicted_transactions_col(bg, 12, native).alias("e12"),
            valuation.predicted_transactions_col(bg, 360, native).alias("e360"),
            valuation.expected_order_value_col(gg).alias("eov"),
            valuation.discounted_clv_col(bg, gg, 12, 0.01, native).alias("clv"),
        ).orderBy("customer_id").collect()
        assert [r.e12 for r in out] == pytest.approx([0.063946, 0.009569, 0.181873], abs=1e-6)
        assert [r.e360 for r in out] == pytest.approx([1.544783, 0.249649, 4.163247], abs=1e-6)
        assert [r.eov for r in out] == pytest.approx([24.663714, 35.218978, 71.469671], abs=1e-6)
        assert [r.clv for r in out] == pytest.approx([35.884153, 8.268723, 280.524979], abs=1e-5)


def test_a_equal_one_limit_is_continuous():
    x, tx, T = np.array([0.0, 3.0]), np.array([0.0, 100.0]), np.array([200.0, 250.0])
    at = series_kernels.expected_purchases_np(360.0, x, tx, T, 0.5, 30.0, 1.0, 2.0)
    near = series_kernels.expected_purchases_np(360.0, x, tx, T, 0.5, 30.0, 1.0 + 1e-7, 2.0)
    assert list(at) == pytest.approx(list(near), rel=1e-5)


def test_no_discount_clv_equals_order_value_times_expectation(spark):
    bg = valuation.BgNbdParams(0.9, 25.0, 0.8, 3.0)
    gg = valuation.GammaGammaParams(6.0, 4.0, 40.0)
    df = spark.createDataFrame([(1, 3, 100, 300, 4, 50.0)], "customer_id long, x long, tx long, T long, n long, m double").withColumn("bgnbd_ok", F.lit(True))
    r = df.select(
        valuation.discounted_clv_col(bg, gg, 12, 0.0).alias("clv"),
        (valuation.expected_order_value_col(gg) * valuation.predicted_transactions_col(bg, 360)).alias("direct"),
    ).first()
    assert r.clv == pytest.approx(r.direct, rel=1e-12)


def _draw_bgnbd(rng, n, r, alpha, a, b, T):
    """Simulate BG/NBD customers observed for T time units."""
    lam = rng.gamma(r, 1.0 / alpha, n)
    p = rng.beta(a, b, n)
    rows = []
    for i in range(n):
        t, x, tx = 0.0, 0, 0.0
        while True:
            t += rng.exponential(1.0 / lam[i])
            if t > T:
                break
            x, tx = x + 1, t
            if rng.random() < p[i]:
                break
        rows.append((i, float(x), float(tx), float(T)))
    return rows


def test_failed_checks_are_counted_one_by_one(spark):
    rows = [(1, 10, 1, 5.0, 100), (2, None, 2, 5.0, None), (3, 3, 1, None, 9), (4, 120, 3, 0.0, 100), (5, 4, 2, -2.0, 4)]
    rfm = spark.createDataFrame(rows, "customer_id long, recency long, frequency long, monetary_avg double, T long")
    inputs = valuation.with_model_inputs(rfm)
    assert [r.customers for r in valuation.failed_checks(inputs).collect()] == [1, 0, 1, 2, 0, 1, 2]
    assert [(r.bgnbd_ok, r.gamma_gamma_ok) for r in inputs.orderBy("customer_id").collect()] == [
        (False, True), (False, True), (False, False), (False, False), (True, False),
    ]


def test_a_series_that_does_not_settle_is_an_error(spark):
    near_one = np.array([1 - 1e-9])
    with pytest.raises(ArithmeticError, match="not settled"):
        series_kernels.hyp2f1_series(np.array([1.5]), np.array([1.2]), np.array([2.0]), near_one)
    # Slow, but it settles: 2F1(1, 1; 2; z) = -ln(1 - z) / z.
    z = 1 - 1e-3
    got = series_kernels.hyp2f1_series(np.array([1.0]), np.array([1.0]), np.array([2.0]), np.array([z]))
    assert got[0] == pytest.approx(-math.log(1 - z) / z, rel=1e-11)
