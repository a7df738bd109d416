"""Vectorised BG/NBD expectation kernels for Arrow-batched pandas UDFs.

The expected number of purchases needs the hypergeometric series 2F1 with up
to a few thousand terms per customer.  As a Spark higher-order ``aggregate``
that series is interpreted element by element (about 3 microseconds a
term); here one NumPy loop advances the series of a whole Arrow batch at
once, stopping when every row's remaining tail is below double precision.
Only this numeric kernel runs in Python; inputs are prepared and results
combined with Spark expressions.  ``tillsight.functions.special.hyp2f1`` is
the same series as a native expression and is used to check this one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

MAX_TERMS = 200_000
TOL = 1e-17


def hyp2f1_series(a, b, c, z, a1_limit: bool = False) -> np.ndarray:
    """2F1(a, b; c; z) for arrays with 0 <= z < 1.

    With ``a1_limit`` it returns instead sum_{k>=1} (a)_k z^k / ((c)_k k),
    the term the BG/NBD expectation needs at a = 1.  Raises ``ArithmeticError`` if the sum
    has not settled after ``MAX_TERMS`` terms (z within about 2e-4 of 1).
    """
    a, b, c, z = (np.asarray(v, dtype=float) for v in np.broadcast_arrays(a, b, c, z))
    n = z.shape[0]
    term = np.ones(n)
    total = np.zeros(n) if a1_limit else np.ones(n)
    active = z > 0
    k = 0
    while k < MAX_TERMS and active.any():
        idx = np.nonzero(active)[0]
        kk = float(k)
        if a1_limit:
            term[idx] *= (a[idx] + kk) / (c[idx] + kk) * z[idx]
            add = term[idx] / (kk + 1.0)
            total[idx] += add
            ratio = np.abs((a[idx] + kk + 1.0) / (c[idx] + kk + 1.0) * z[idx])
        else:
            term[idx] *= (a[idx] + kk) * (b[idx] + kk) / ((c[idx] + kk) * (kk + 1.0)) * z[idx]
            add = term[idx]
            total[idx] += add
            ratio = np.abs(
                (a[idx] + kk + 1.0) * (b[idx] + kk + 1.0) / ((c[idx] + kk + 1.0) * (kk + 2.0)) * z[idx]
            )
        done = (np.abs(add) <= TOL * np.abs(total[idx])) & (ratio < 1.0) & (k >= 4)
        done |= add == 0.0
        active[idx[done]] = False
        k += 1
    if active.any():
        raise ArithmeticError(f"the series has not settled after {MAX_TERMS} terms: z = {z[active].max()}")
    return total


def expected_purchases_np(t, x, tx, T, r, alpha, a, b) -> np.ndarray:
    """E(t) of the BG/NBD model for arrays (Euler's form of 2F1, limit at a = 1)."""
    t, x, tx, T = (np.asarray(v, dtype=float) for v in np.broadcast_arrays(t, x, tx, T))
    out = np.zeros_like(t)
    pos = t > 0
    if not pos.any():
        return out
    t, x, tx, T = t[pos], x[pos], tx[pos], T[pos]
    z = t / (alpha + T + t)
    c = a + b + x - 1.0
    with np.errstate(over="ignore", divide="ignore", invalid="ignore"):
        log_odds = np.log(a) - np.log(b + x - 1.0) + (r + x) * (np.log(alpha + T) - np.log(alpha + tx))
        odds = np.where(x > 0, np.exp(log_odds), 0.0)
    if a == 1.0:
        body = c * (-np.log1p(-z) - hyp2f1_series(b - r, 0.0, c, z, a1_limit=True))
    else:
        h = np.power(1.0 - z, a - 1.0) * hyp2f1_series(c - x - r, a - 1.0, c, z)
        body = c / (a - 1.0) * (1.0 - h)
    out[pos] = body / (1.0 + odds)
    return out


def _clean_inputs(x: pd.Series, tx: pd.Series, T: pd.Series):
    ok = x.notna() & tx.notna() & T.notna()
    return ok.to_numpy(), x.fillna(0).to_numpy(float), tx.fillna(0).to_numpy(float), T.fillna(0).to_numpy(float)


def expected_purchases_col(horizon_days: float, r: float, alpha: float, a: float, b: float):
    """A column function (x, tx, T) -> E(horizon_days), evaluated per Arrow batch."""

    @pandas_udf("double")
    def _expected(x: pd.Series, tx: pd.Series, T: pd.Series) -> pd.Series:
        ok, xv, txv, tv = _clean_inputs(x, tx, T)
        res = np.full(len(xv), np.nan)
        if ok.any():
            res[ok] = expected_purchases_np(float(horizon_days), xv[ok], txv[ok], tv[ok], r, alpha, a, b)
        return pd.Series(np.where(ok, res, np.nan))

    def apply(x: Column, tx: Column, T: Column) -> Column:
        out = _expected(x.cast("double"), tx.cast("double"), T.cast("double"))
        return F.when(~F.isnan(out), out)

    return apply


def discounted_purchases_col(
    months: int, discount_rate: float, days_per_month: float, r: float, alpha: float, a: float, b: float
):
    """A column function (x, tx, T) -> sum_i (E(30 i) - E(30 (i-1))) / (1+d)^i, per batch."""

    @pandas_udf("double")
    def _discounted(x: pd.Series, tx: pd.Series, T: pd.Series) -> pd.Series:
        ok, xv, txv, tv = _clean_inputs(x, tx, T)
        res = np.full(len(xv), np.nan)
        if ok.any():
            xs, txs, ts = xv[ok], txv[ok], tv[ok]
            prev = np.zeros(len(xs))
            acc = np.zeros(len(xs))
            for i in range(1, months + 1):
                cur = expected_purchases_np(i * days_per_month, xs, txs, ts, r, alpha, a, b)
                acc += (cur - prev) / (1.0 + discount_rate) ** i
                prev = cur
            res[ok] = acc
        return pd.Series(res)

    def apply(x: Column, tx: Column, T: Column) -> Column:
        out = _discounted(x.cast("double"), tx.cast("double"), T.cast("double"))
        return F.when(~F.isnan(out), out)

    return apply


def horizon_and_discounted_col(
    horizon_days: float,
    months: int,
    discount_rate: float,
    days_per_month: float,
    r: float,
    alpha: float,
    a: float,
    b: float,
):
    """A column function (x, tx, T) -> struct(predicted, discounted): E(horizon_days) and
    sum_i (E(30 i) - E(30 (i-1))) / (1+d)^i from one pass over each Arrow batch."""

    @pandas_udf("predicted double, discounted double")
    def _both(x: pd.Series, tx: pd.Series, T: pd.Series) -> pd.DataFrame:
        ok, xv, txv, tv = _clean_inputs(x, tx, T)
        pred = np.full(len(xv), np.nan)
        disc = np.full(len(xv), np.nan)
        if ok.any():
            xs, txs, ts = xv[ok], txv[ok], tv[ok]
            pred[ok] = expected_purchases_np(float(horizon_days), xs, txs, ts, r, alpha, a, b)
            prev = np.zeros(len(xs))
            acc = np.zeros(len(xs))
            for i in range(1, months + 1):
                cur = expected_purchases_np(i * days_per_month, xs, txs, ts, r, alpha, a, b)
                acc += (cur - prev) / (1.0 + discount_rate) ** i
                prev = cur
            disc[ok] = acc
        return pd.DataFrame({"predicted": pred, "discounted": disc})

    def apply(x: Column, tx: Column, T: Column) -> Column:
        return _both(x.cast("double"), tx.cast("double"), T.cast("double"))

    return apply


def values_by_setting_col(
    settings: list[tuple[int, float]], days_per_month: float, r: float, alpha: float, a: float, b: float
):
    """A column function (x, tx, T) -> struct(predicted_0, discounted_0, predicted_1, ...).

    Each setting is a number of months and a discount rate.  Its two values are those of
    ``horizon_and_discounted_col`` with a horizon of as many months.  All settings share
    one series of months, which is the costly part.
    """
    names = [f"{kind}_{i}" for i in range(len(settings)) for kind in ("predicted", "discounted")]

    @pandas_udf(", ".join(f"{name} double" for name in names))
    def _all(x: pd.Series, tx: pd.Series, T: pd.Series) -> pd.DataFrame:
        ok, xv, txv, tv = _clean_inputs(x, tx, T)
        out = {name: np.full(len(xv), np.nan) for name in names}
        if ok.any():
            xs, txs, ts = xv[ok], txv[ok], tv[ok]
            prev = np.zeros(len(xs))
            sums = [np.zeros(len(xs)) for _ in settings]
            for month in range(1, max(months for months, _ in settings) + 1):
                cur = expected_purchases_np(month * days_per_month, xs, txs, ts, r, alpha, a, b)
                for i, (months, rate) in enumerate(settings):
                    if month <= months:
                        sums[i] += (cur - prev) / (1.0 + rate) ** month
                    if month == months:
                        out[f"predicted_{i}"][ok], out[f"discounted_{i}"][ok] = cur, sums[i]
                prev = cur
        return pd.DataFrame(out)

    return lambda x, tx, T: _all(x.cast("double"), tx.cast("double"), T.cast("double"))
