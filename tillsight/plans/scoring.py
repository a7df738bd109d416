"""Scoring customers: segments, expected purchases, CLV and CLV tier in one table."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions import series_kernels
from tillsight.operators import reports, valuation
from tillsight.operators.valuation import BgNbdParams, GammaGammaParams
from tillsight.schemas import RESULT_COLUMNS, SEGMENT_COLUMNS


def value_columns(
    bg: BgNbdParams, gg: GammaGammaParams, horizon_days: float, months: int, discount_rate: float
) -> tuple[Column, Column]:
    """Expected purchases and CLV of rows with model inputs, from one pass of the series kernel.

    Each is null for customers failing its model's input checks.
    """
    kernel = series_kernels.horizon_and_discounted_col(
        horizon_days, months, discount_rate, float(valuation.DAYS_PER_MONTH), bg.r, bg.alpha, bg.a, bg.b
    )
    both = kernel(F.col("x"), F.col("tx"), F.col("T"))
    return checked_values(both["predicted"], both["discounted"], gg)


def checked_values(predicted: Column, discounted: Column, gg: GammaGammaParams) -> tuple[Column, Column]:
    """Expected purchases and CLV from a kernel's results, null where a model's input checks fail."""
    eov = valuation.expected_order_value_col(gg)
    discounted = F.when(~F.isnan(discounted), discounted)
    return (
        F.when(F.col("bgnbd_ok") & ~F.isnan(predicted), predicted),
        F.when(F.col("bgnbd_ok") & eov.isNotNull(), eov * discounted),
    )


def score_segmented(
    segmented: DataFrame,
    bg: BgNbdParams,
    gg: GammaGammaParams,
    horizon_days: float = 360,
    months: int = 12,
    discount_rate: float = 0.01,
    inputs: str = valuation.PAPER,
    tiers: str = "exact",
) -> DataFrame:
    """The 14-column results: segmented rows plus predicted purchases, CLV and CLV tier.

    Model columns are null for customers failing their model's input checks.
    Both expectations come from one pass of the series kernel per Arrow
    batch.  The CLV tier needs quartile edges of this table's CLV, so the
    scored rows are cached at customer grain for the edge passes and the
    final projection; ``tiers="approx"`` uses sketch edges instead.
    """
    with_inputs = valuation.with_model_inputs(segmented, inputs)
    predicted, clv = value_columns(bg, gg, horizon_days, months, discount_rate)
    scored = with_inputs.select(
        *SEGMENT_COLUMNS,
        predicted.alias("predicted_transactions"),
        clv.alias("clv"),
    ).persist(StorageLevel.MEMORY_AND_DISK)
    return reports.clv_tiers(scored, approximate=(tiers == "approx")).select(*RESULT_COLUMNS)
