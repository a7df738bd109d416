"""Model inputs, scoring with given parameters, and discounted customer value.

Everything here is a projection at customer grain: no shuffle, and the
parameters enter as literals.  The expected-purchase series runs in a
vectorised pandas UDF per Arrow batch by default (``native=False``); the
same series as a native Spark ``aggregate`` expression is available with
``native=True`` and serves as the cross-check.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions import clv_models, series_kernels

log = logging.getLogger(__name__)

PAPER = "paper"
LITERAL = "literal"
DEFAULT_FIT_ID = 7301
DAYS_PER_MONTH = 30


@dataclass(frozen=True)
class BgNbdParams:
    """BG/NBD parameters; ``alpha`` is in days."""

    r: float
    alpha: float
    a: float
    b: float


@dataclass(frozen=True)
class GammaGammaParams:
    """Gamma-Gamma parameters; ``v`` is in currency units."""

    p: float
    q: float
    v: float


# What each model asks of a customer's inputs.
INPUT_CHECKS = {
    "bgnbd": {
        "times and purchases are known": "x is not null and tx is not null and T is not null",
        "purchases are not negative": "x >= 0",
        "the last purchase lies within the customer's age": "tx >= 0 and tx <= T",
        "without a repeat purchase there is no time of one": "x != 0 or tx = 0",
    },
    "gamma_gamma": {
        "there is a purchase": "n is not null and n > 0",
        "the mean spend is known": "m is not null",
        "the mean spend is positive": "m > 0",
    },
}


def with_model_inputs(rfm: DataFrame, inputs: str = PAPER) -> DataFrame:
    """Add the model inputs x, tx, n, m and the validity flags, keeping every column.

    ``paper``: x = frequency - 1 (repeat purchases), tx = T - recency (age at
    the last purchase).  ``literal``: x = frequency, tx = recency, as a
    pipeline that passes the RFM columns unchanged would.  Both: n =
    frequency, m = monetary_avg.  Flags are never null: BG/NBD needs x, tx, T
    known, x >= 0, 0 <= tx <= T and tx = 0 when x = 0; Gamma-Gamma needs
    n > 0 and m > 0.
    """
    if inputs == PAPER:
        x = F.col("frequency") - 1
        tx = F.col("T") - F.col("recency")
    elif inputs == LITERAL:
        x = F.col("frequency")
        tx = F.col("recency")
    else:
        raise ValueError(f"unknown inputs mode {inputs!r}")
    out = rfm.withColumns(
        {
            "x": x.cast("long"),
            "tx": tx.cast("long"),
            "n": F.col("frequency").cast("long"),
            "m": F.col("monetary_avg"),
        }
    )
    return out.withColumns(
        {
            f"{model}_ok": F.coalesce(F.expr(" and ".join(f"({test})" for test in checks.values())), F.lit(False))
            for model, checks in INPUT_CHECKS.items()
        }
    )


def model_inputs(rfm: DataFrame, inputs: str = PAPER) -> DataFrame:
    """Per customer the inputs of both models, with validity flags (see ``with_model_inputs``)."""
    return with_model_inputs(rfm, inputs).select(
        "customer_id", "x", "tx", F.col("T").cast("long").alias("T"), "n", "m",
        "bgnbd_ok", "gamma_gamma_ok",
    )


def failed_checks(inputs: DataFrame) -> DataFrame:
    """``model, check, customers``: how many customers fail each single check.

    A check on a missing value is not counted as failed, only the one that it is known.
    """
    counts = [
        (model, check, F.count_if(~F.expr(test)))
        for model, checks in INPUT_CHECKS.items()
        for check, test in checks.items()
    ]
    one = inputs.agg(*[count.alias(f"_{i}") for i, (_, _, count) in enumerate(counts)])
    rows = [
        F.struct(F.lit(model).alias("model"), F.lit(check).alias("check"), F.col(f"_{i}").alias("customers"))
        for i, (model, check, _) in enumerate(counts)
    ]
    return one.select(F.inline(F.array(*rows)))


def input_check_counts(inputs: DataFrame) -> dict:
    """How many customers fail each model's input checks (one small aggregate)."""
    row = inputs.agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(~F.col("bgnbd_ok")).alias("bgnbd_invalid"),
        F.count_if(~F.col("gamma_gamma_ok")).alias("gamma_gamma_invalid"),
    ).first()
    counts = row.asDict()
    log.info("model input checks: %s", counts)
    return counts


def stored_params(model_fits: DataFrame, fit_id: int = DEFAULT_FIT_ID):
    """Parameters of one stored fit (a single-row lookup on the small fits table)."""
    rows = model_fits.filter(F.col("fit_id") == fit_id).collect()
    if not rows:
        raise ValueError(f"fit {fit_id} not found")
    r = rows[0]
    return (
        BgNbdParams(r["r"], r["alpha"], r["a"], r["b"]),
        GammaGammaParams(r["p"], r["q"], r["v"]),
    )


def fitted_params(bgnbd: dict, gamma_gamma: dict) -> tuple[BgNbdParams, GammaGammaParams]:
    """Parameters out of the results of ``fitting.fit_models``."""
    return (
        BgNbdParams(*[bgnbd[k] for k in ("r", "alpha", "a", "b")]),
        GammaGammaParams(*[gamma_gamma[k] for k in ("p", "q", "v")]),
    )


def _bg(params: BgNbdParams):
    return dict(r=F.lit(params.r), alpha=F.lit(params.alpha), a=F.lit(params.a), b=F.lit(params.b))


def _gg(params: GammaGammaParams):
    return dict(p=F.lit(params.p), q=F.lit(params.q), v=F.lit(params.v))


def predicted_transactions_col(bg: BgNbdParams, horizon_days: float, native: bool = False):
    """E(horizon_days) for customers passing the BG/NBD checks, else null."""
    if native:
        e = clv_models.expected_purchases(F.lit(float(horizon_days)), "x", "tx", "T", **_bg(bg))
    else:
        kernel = series_kernels.expected_purchases_col(horizon_days, bg.r, bg.alpha, bg.a, bg.b)
        e = kernel(F.col("x"), F.col("tx"), F.col("T"))
    return F.when(F.col("bgnbd_ok"), e)


def probability_alive_col(bg: BgNbdParams):
    return F.when(F.col("bgnbd_ok"), clv_models.probability_alive("x", "tx", "T", **_bg(bg)))


def expected_order_value_col(gg: GammaGammaParams):
    return clv_models.expected_order_value("n", "m", **_gg(gg))


def discounted_purchases_col(
    bg: BgNbdParams, months: int = 12, discount_rate: float = 0.01, native: bool = False
):
    """sum_{i=1..months} (E(30 i) - E(30 (i-1))) / (1 + d)^i."""
    if not native:
        kernel = series_kernels.discounted_purchases_col(
            months, discount_rate, float(DAYS_PER_MONTH), bg.r, bg.alpha, bg.a, bg.b
        )
        return kernel(F.col("x"), F.col("tx"), F.col("T"))
    params = _bg(bg)
    cum = F.transform(
        F.sequence(F.lit(0), F.lit(months)),
        lambda i: clv_models.expected_purchases(
            i.cast("double") * F.lit(float(DAYS_PER_MONTH)), "x", "tx", "T", **params
        ),
    )
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(months)),
        F.lit(0.0),
        lambda acc, i: acc
        + (F.element_at(cum, i + 1) - F.element_at(cum, i))
        / F.pow(F.lit(1.0 + discount_rate), i.cast("double")),
    )


def discounted_clv_col(
    bg: BgNbdParams,
    gg: GammaGammaParams,
    months: int = 12,
    discount_rate: float = 0.01,
    native: bool = False,
):
    """Expected order value times the discounted expected purchases; null when a factor is null.

    A month is 30 days and no margin is applied, so this is revenue.
    """
    eov = expected_order_value_col(gg)
    factor = discounted_purchases_col(bg, months, discount_rate, native)
    return F.when(F.col("bgnbd_ok") & eov.isNotNull(), eov * factor)


def score_inputs(
    inputs: DataFrame,
    bg: BgNbdParams,
    gg: GammaGammaParams,
    horizon_days: float = 360,
    months: int = 12,
    discount_rate: float = 0.01,
) -> DataFrame:
    """Add predicted_transactions, p_alive, expected_order_value and clv to model inputs."""
    return inputs.select(
        "*",
        predicted_transactions_col(bg, horizon_days).alias("predicted_transactions"),
        probability_alive_col(bg).alias("p_alive"),
        expected_order_value_col(gg).alias("expected_order_value"),
        discounted_clv_col(bg, gg, months, discount_rate).alias("clv"),
    )


def loglik_per_fit(inputs: DataFrame, model_fits: DataFrame, model: str) -> DataFrame:
    """Mean log-likelihood of the valid customers at each stored fit's parameters.

    The fits table is small and does not grow with the data; it is broadcast
    and crossed with the valid customers, then one grouped aggregate sums the
    likelihood per fit.
    """
    fits = model_fits.select("fit_id", "r", "alpha", "a", "b", "p", "q", "v")
    if model == "bgnbd":
        valid = inputs.filter("bgnbd_ok").select("x", "tx", "T")
        ll = clv_models.bgnbd_loglik("x", "tx", "T", "r", "alpha", "a", "b")
    elif model == "gamma_gamma":
        valid = inputs.filter("gamma_gamma_ok").select("n", "m")
        ll = clv_models.gamma_gamma_loglik("n", "m", "p", "q", "v")
    else:
        raise ValueError(model)
    per_fit = (
        valid.crossJoin(F.broadcast(fits))
        .groupBy("fit_id")
        .agg(F.count(F.lit(1)).alias("customers"), F.avg(ll).alias("mean_loglik"))
    )
    return (
        fits.select("fit_id")
        .join(per_fit, on="fit_id", how="left")
        .select(
            "fit_id",
            F.coalesce("customers", F.lit(0)).cast("long").alias("customers"),
            "mean_loglik",
        )
    )
