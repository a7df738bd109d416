"""BG/NBD and Gamma-Gamma formulas as column expressions.

Notation (Fader, Hardie & Lee 2005; Fader & Hardie 2013): ``x`` repeat
purchases, ``tx`` age at the last purchase, ``T`` age now (all in the same
time unit as ``alpha``), ``n`` purchases and ``m`` mean spend.

BG/NBD log-likelihood::

    LL = lnG(r+x) - lnG(r) + r ln(alpha) + lnG(a+b) + lnG(b+x) - lnG(b) - lnG(a+b+x)
         + ln((alpha+T)^-(r+x) + [x>0] a/(b+x-1) (alpha+tx)^-(r+x))

Expected purchases in the next ``t`` (Euler's transformation of 2F1)::

    z = t / (alpha+T+t),  c = a+b+x-1
    E(t) = c/(a-1) (1 - (1-z)^(a-1) 2F1(a+b-1-r, a-1; c; z))
           / (1 + [x>0] a/(b+x-1) ((alpha+T)/(alpha+tx))^(r+x))

with its limit at ``a = 1``.  Gamma-Gamma log-likelihood and the expected
spend per purchase::

    LL = lnG(pn+q) - lnG(pn) - lnG(q) + q ln v + (pn-1) ln m + pn ln n - (pn+q) ln(nm+v)
    E(M) = p (v + n m) / (p n + q - 1)
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillsight.functions.special import hyp2f1, hyp2f1_a1_limit_series, lngamma


def _c(x) -> Column:
    if isinstance(x, Column):
        return x
    if isinstance(x, str):
        return F.col(x)
    return F.lit(float(x))


def bgnbd_constant(r: float, alpha: float, a: float, b: float) -> float:
    """The parameter-only part of the BG/NBD log-likelihood: -lnG(r) + r ln(alpha) + lnG(a+b) - lnG(b)."""
    return -math.lgamma(r) + r * math.log(alpha) + math.lgamma(a + b) - math.lgamma(b)


def gamma_gamma_constant(p: float, q: float, v: float) -> float:
    """The parameter-only part of the Gamma-Gamma log-likelihood: -lnG(q) + q ln(v)."""
    return -math.lgamma(q) + q * math.log(v)


def bgnbd_loglik(x, tx, T, r, alpha, a, b, const=None) -> Column:
    """Per-customer BG/NBD log-likelihood (log-sum-exp for the last term).

    ``const`` may carry ``bgnbd_constant`` of the parameters, precomputed.
    """
    x, tx, T = _c(x).cast("double"), _c(tx).cast("double"), _c(T).cast("double")
    r, alpha, a, b = _c(r), _c(alpha), _c(a), _c(b)
    if const is None:
        const = -lngamma(r) + r * F.log(alpha) + lngamma(a + b) - lngamma(b)
    head = const + lngamma(r + x) + lngamma(b + x) - lngamma(a + b + x)
    l1 = -(r + x) * F.log(alpha + T)
    l2 = F.log(a) - F.log(b + x - F.lit(1.0)) - (r + x) * F.log(alpha + tx)
    # ln(e^l1 + e^l2) = max + ln(1 + e^-(|l1 - l2|))
    both = F.greatest(l1, l2) + F.log1p(F.exp(-F.abs(l1 - l2)))
    tail = F.when(x > 0, both).otherwise(l1)
    return head + tail


def bgnbd_count_terms(x, r, a, b, const) -> Column:
    """The part of the BG/NBD log-likelihood that depends on x only (plus the constant)."""
    x = _c(x).cast("double")
    r, a, b = _c(r), _c(a), _c(b)
    return _c(const) + lngamma(r + x) + lngamma(b + x) - lngamma(a + b + x)


def bgnbd_recency_term(x, tx, T, r, alpha, a, b) -> Column:
    """The part of the BG/NBD log-likelihood that depends on tx and T."""
    x, tx, T = _c(x).cast("double"), _c(tx).cast("double"), _c(T).cast("double")
    r, alpha, a, b = _c(r), _c(alpha), _c(a), _c(b)
    l1 = -(r + x) * F.log(alpha + T)
    l2 = F.log(a) - F.log(b + x - F.lit(1.0)) - (r + x) * F.log(alpha + tx)
    return F.when(x > 0, F.greatest(l1, l2) + F.log1p(F.exp(-F.abs(l1 - l2)))).otherwise(l1)


def gamma_gamma_count_terms(n, p, q, const) -> Column:
    """The part of the Gamma-Gamma log-likelihood that depends on n only (plus the constant)."""
    n = _c(n).cast("double")
    p, q = _c(p), _c(q)
    return _c(const) + lngamma(p * n + q) - lngamma(p * n) + p * n * F.log(n)


def gamma_gamma_spend_term(n, m, p, q, v) -> Column:
    """The part of the Gamma-Gamma log-likelihood that depends on the mean spend."""
    n, m = _c(n).cast("double"), _c(m).cast("double")
    p, q, v = _c(p), _c(q), _c(v)
    return (p * n - F.lit(1.0)) * F.log(m) - (p * n + q) * F.log(n * m + v)


def _dropout_odds(x, tx, T, r, alpha, a, b) -> Column:
    """[x>0] a/(b+x-1) ((alpha+T)/(alpha+tx))^(r+x), computed in logs."""
    log_odds = (
        F.log(a)
        - F.log(b + x - F.lit(1.0))
        + (r + x) * (F.log(alpha + T) - F.log(alpha + tx))
    )
    return F.when(x > 0, F.exp(log_odds)).otherwise(F.lit(0.0))


def probability_alive(x, tx, T, r, alpha, a, b) -> Column:
    """P(still active | x, tx, T) = 1 / (1 + dropout odds); 1 when x = 0."""
    x, tx, T = _c(x).cast("double"), _c(tx).cast("double"), _c(T).cast("double")
    r, alpha, a, b = _c(r), _c(alpha), _c(a), _c(b)
    return F.lit(1.0) / (F.lit(1.0) + _dropout_odds(x, tx, T, r, alpha, a, b))


def expected_purchases(t, x, tx, T, r, alpha, a, b) -> Column:
    """E(t): expected purchases in the next ``t`` time units; E(0) = 0."""
    t = _c(t).cast("double")
    x, tx, T = _c(x).cast("double"), _c(tx).cast("double"), _c(T).cast("double")
    r, alpha, a, b = _c(r), _c(alpha), _c(a), _c(b)
    z = t / (alpha + T + t)
    c = a + b + x - F.lit(1.0)
    denom = F.lit(1.0) + _dropout_odds(x, tx, T, r, alpha, a, b)
    general = (
        c
        / (a - F.lit(1.0))
        * (F.lit(1.0) - F.pow(F.lit(1.0) - z, a - F.lit(1.0)) * hyp2f1(c - x - r, a - F.lit(1.0), c, z))
    )
    # At a = 1 the first factor's 0/0 is replaced by its limit:
    # c * (-ln(1-z) - sum_k (b-r)_k z^k / ((c)_k k)).
    limit = c * (-F.log(F.lit(1.0) - z) - hyp2f1_a1_limit_series(b - r, c, z))
    body = F.when(a == F.lit(1.0), limit).otherwise(general)
    return F.when(t <= 0, F.lit(0.0)).otherwise(body / denom)


def gamma_gamma_loglik(n, m, p, q, v, const=None) -> Column:
    """Per-customer Gamma-Gamma log-likelihood.

    ``const`` may carry ``gamma_gamma_constant`` of the parameters, precomputed.
    """
    n, m = _c(n).cast("double"), _c(m).cast("double")
    p, q, v = _c(p), _c(q), _c(v)
    pn = p * n
    if const is None:
        const = -lngamma(q) + q * F.log(v)
    return (
        lngamma(pn + q)
        - lngamma(pn)
        + const
        + (pn - F.lit(1.0)) * F.log(m)
        + pn * F.log(n)
        - (pn + q) * F.log(n * m + v)
    )


def expected_order_value(n, m, p, q, v) -> Column:
    """p (v + n m) / (p n + q - 1); null when m is null or the denominator is 0 or less."""
    n, m = _c(n).cast("double"), _c(m).cast("double")
    p, q, v = _c(p), _c(q), _c(v)
    denom = p * n + q - F.lit(1.0)
    return F.when(m.isNotNull() & (denom > 0), p * (v + n * m) / denom)
