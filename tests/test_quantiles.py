"""Exact quantiles against NumPy, with ties, few values and brackets that miss."""

import datetime as dt

import numpy as np
import pytest

from tillsight.operators import quantiles
from tillsight.operators.quantiles import span_quantiles

PROBS = [0.0, 0.1, 0.25, 0.5, 0.75, 1.0]


@pytest.mark.parametrize("accuracy", [100, 100_000])
def test_quantiles_of_groups_are_numpys(spark, accuracy):
    draw = np.random.default_rng(3)
    values = {
        "spread": draw.normal(size=5000), "ties": draw.integers(0, 4, 3000).astype(float), "one": np.array([7.5]),
        "two": np.array([1.0, 2.0]), "hot": np.r_[np.zeros(4000), draw.random(50)],
    }
    rows = [(name, float(v)) for name, column in values.items() for v in column] + [("none", None), ("two", None), (None, 1.0)]
    df = spark.createDataFrame(rows, "name string, v double").repartition(5)
    found = quantiles.exact_quantiles(df, "v", PROBS, ["name"], accuracy)
    assert {key[0] for key in found} == set(values)
    for name, column in values.items():
        got = found[(name,)]
        assert (got["n"], got["min"], got["max"]) == (len(column), column.min(), column.max())
        assert got["q"] == pytest.approx(np.quantile(column, PROBS).tolist(), rel=1e-14, abs=1e-300)


def test_a_missed_bracket_is_widened(spark, monkeypatch):
    df = spark.range(1000).selectExpr("cast(id as double) as v")
    right, margins = quantiles._brackets, []

    def off_target(vals, probs, group_cols, accuracy, margin):
        stats = right(vals, probs, group_cols, accuracy, margin)
        if not margins:
            stats[()]["brackets"] = [0.0, 1.0] * len(probs)
        margins.append(margin)
        return stats

    monkeypatch.setattr(quantiles, "_brackets", off_target)
    assert quantiles.exact_quantiles(df, "v", [0.5])[()]["q"] == [499.5]
    assert margins == [pytest.approx(3e-5), pytest.approx(3e-4)]


def test_no_values_give_no_quantiles(spark):
    assert quantiles.exact_quantiles(spark.createDataFrame([(None,)], "v double"), "v", [0.5]) == {}


def test_quantiles_of_spans_against_every_month(spark):
    draw = np.random.default_rng(4)
    months = [dt.date(2023 + m // 12, m % 12 + 1, 1) for m in range(30)]
    rows = []
    for _ in range(4000):
        start, end = sorted(int(m) for m in draw.integers(0, 30, 2))
        if start < 12 or start > 14:  # in some months nothing begins
            rows += [("spend", float(draw.normal()), months[start], months[end]), ("count", float(draw.integers(1, 6)), months[start], months[end])]
    rows.append(("none", None, months[0], months[3]))
    spans = spark.createDataFrame(rows, "metric string, value double, valid_from date, valid_to date")
    found = span_quantiles(spans, [0.25, 0.5, 0.75])
    for metric in ("spend", "count"):
        for month in months:
            values = sorted(v for m, v, a, b in rows if m == metric and a <= month <= b)
            if not values:
                assert (metric, month) not in found
                continue
            for p, (lower, upper, fraction) in zip((0.25, 0.5, 0.75), found[metric, month], strict=True):
                position = (len(values) - 1) * p
                k = int(position)
                assert (lower, upper, fraction) == (values[k], values[min(k + 1, len(values) - 1)], position - k)
    assert {metric for metric, _ in found} == {"spend", "count"}
