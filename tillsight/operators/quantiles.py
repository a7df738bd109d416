"""Exact and approximate quantiles that never gather a column into one task.

Spark's exact ``percentile`` aggregate keeps a map of every distinct value;
for a global quantile all those maps meet in one task, which fails once a
continuous column (mean spend, CLV) has hundreds of millions of values.

``exact_quantiles`` instead runs two aggregates:

1. ``percentile_approx`` with a known rank error ``1/accuracy`` brackets each
   wanted position between two approximate quantiles.  Its buffers are
   sketches of bounded size, merged map-side.
2. A second aggregate counts, per group, the values below each bracket and
   the copies of each distinct value inside the brackets (ties collapse into
   one row, so a value held by a third of the rows costs one row; the rest
   is bounded by about ``8 n / accuracy`` values per bracket).  A running count
   over the values of a bracket then picks the order statistics.

The result is the linearly interpolated quantile at position ``(n - 1) p`` in
sorted order, computed as ``lo + (hi - lo) * frac`` so that equal neighbours
give exactly their value.  Only the edges reach the Spark driver.  Should a bracket
miss its position, both steps run again with wider ones; the widest reach from
the smallest value to the largest.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 100_000


def interpolate(lo: float, hi: float, frac: float) -> float:
    return lo if frac == 0.0 else lo + (hi - lo) * frac


def exact_quantiles(
    df: DataFrame,
    column: str,
    probs: Sequence[float],
    group_cols: Sequence[str] = (),
    accuracy: int = DEFAULT_ACCURACY,
) -> dict:
    """Exact interpolated quantiles of ``column`` per group.

    Returns ``{group_key_tuple: {"n": n, "min": .., "max": .., "q": [..]}}``;
    nulls are skipped and groups with no value are absent.  The result has one
    entry per group, so it is small by construction.
    """
    group_cols, probs = list(group_cols), [float(p) for p in probs]
    vals = df.select(*group_cols, F.col(column).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    margin = 3.0 / accuracy
    while True:
        stats = _brackets(vals, probs, group_cols, accuracy, margin)
        edges = _order_statistics(vals, probs, group_cols, stats) if stats else {}
        if len(edges) == len(stats) * len(probs):
            break
        margin *= 10

    def quantile(key: tuple, i: int) -> float:
        position = (stats[key]["n"] - 1) * probs[i]
        return interpolate(*edges[key, i], position - math.floor(position))

    return {
        key: {"n": st["n"], "min": st["min"], "max": st["max"], "q": [quantile(key, i) for i in range(len(probs))]}
        for key, st in stats.items()
    }


def _brackets(vals: DataFrame, probs: list[float], group_cols: list[str], accuracy: int, margin: float) -> dict:
    """Per group the count, the range, and two values around each wanted position."""
    wanted = [min(1.0, max(0.0, p + side)) for p in probs for side in (-margin, margin)]
    rows = (
        vals.groupBy(*group_cols)
        .agg(
            F.count("*").alias("_n"),
            F.min("_v").alias("_min"),
            F.max("_v").alias("_max"),
            F.percentile_approx("_v", wanted, accuracy).alias("_br"),
        )
        .filter(" and ".join(["_n > 0"] + [f"`{c}` is not null" for c in group_cols]))
        .collect()
    )
    stats = {}
    for row in rows:
        ends = {0.0: row["_min"], 1.0: row["_max"]}
        brackets = [float(ends.get(p, v)) for p, v in zip(wanted, row["_br"])]
        stats[tuple(row[c] for c in group_cols)] = {"n": row["_n"], "min": row["_min"], "max": row["_max"], "brackets": brackets}
    return stats


def _order_statistics(vals: DataFrame, probs: list[float], group_cols: list[str], stats: dict) -> dict:
    """``{(group_key, i): (lower, upper)}``: the values on both sides of the i-th position.

    A position outside its bracket has no entry.
    """
    types = dict(vals.dtypes)
    bounds = vals.sparkSession.createDataFrame(
        [(*key, st["n"], *st["brackets"]) for key, st in stats.items()],
        ", ".join([f"`{c}` {types[c]}" for c in group_cols] + ["_n long"]
                  + [f"_lo{i} double, _hi{i} double" for i in range(len(probs))]),
    )
    # One row per group: the group count is bounded by the caller's design
    # (one global group, four tiers, or the months of the span).
    bounded = vals.join(F.broadcast(bounds), on=group_cols) if group_cols else vals.crossJoin(F.broadcast(bounds))
    # Bit i tells whether a value lies below the i-th bracket, or inside it.
    below, inside = (
        sum((F.when(F.expr(test.format(i=i)), 1 << i).otherwise(0) for i in range(len(probs))), F.lit(0))
        for test in ("_v < _lo{i}", "_v between _lo{i} and _hi{i}")
    )
    cells = (
        bounded.select(*group_cols, "_n", "_v", below.alias("_below"), inside.alias("_inside"))
        .withColumn("_v", F.when(F.col("_inside") != 0, F.col("_v")))
        .groupBy(*group_cols, "_n", "_v", "_below", "_inside")
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    position = F.element_at(F.array(*map(F.lit, probs)), F.col("_i") + 1) * (F.col("_n") - 1)
    by_bracket = (
        cells.withColumn("_i", F.explode(F.array(*map(F.lit, range(len(probs))))))
        .withColumn("_v", F.expr("case when shiftright(_inside, _i) & 1 = 1 then _v end"))
        .filter("_v is not null or shiftright(_below, _i) & 1 = 1")
    )
    # Values below the bracket have no value here and are counted first.
    upto = F.sum("_copies").over(Window.partitionBy(*group_cols, "_i").orderBy(F.asc_nulls_first("_v")))
    lower = F.floor(position)
    upper = F.least(lower + 1, F.col("_n") - 1)
    at = lambda rank: F.max(F.when((F.col("_upto") - F.col("_copies") <= rank) & (rank < F.col("_upto")), F.col("_v")))
    picked = (
        by_bracket.withColumn("_upto", upto)
        .filter("_v is not null")
        .groupBy(*group_cols, "_i")
        .agg(at(lower).alias("_lower"), at(upper).alias("_upper"))
        .filter("_lower is not null and _upper is not null")
        .collect()
    )
    return {(tuple(row[c] for c in group_cols), row["_i"]): (row["_lower"], row["_upper"]) for row in picked}


BINS = 500


def _bins(batch: pa.RecordBatch, cuts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Metric number, value and bin of each row."""
    number, value = batch.column("number").to_numpy(), batch.column("value").to_numpy()
    found = np.zeros(len(value), np.int32)
    for i, own_cuts in enumerate(cuts):
        own = number == i
        found[own] = np.searchsorted(own_cuts, value[own])
    return number, value, found


def _changes(batches: Iterator[pa.RecordBatch], cuts: list[np.ndarray], months: list[dt.date]) -> Iterator[pa.RecordBatch]:
    """How many more spans hold in each month than in the one before, and the range of values, per metric and bin."""
    shape = len(cuts), max(map(len, cuts)) + 1, len(months)
    change = np.zeros(shape, np.int64)
    least, most = np.full(shape[:2], np.inf), np.full(shape[:2], -np.inf)
    used = np.zeros(shape, bool)
    starts = np.array(months, "datetime64[D]")
    for batch in batches:
        number, value, found = _bins(batch, cuts)
        begin, end = (np.searchsorted(starts, batch.column(c).to_numpy(zero_copy_only=False)) for c in ("valid_from", "valid_to"))
        np.add.at(change, (number, found, begin), 1)
        np.add.at(change, (number, found, end + 1), -1)
        used[number, found, begin] = True
        used[number, found, end + 1] = True
        np.fmin.at(least, (number, found), value)
        np.fmax.at(most, (number, found), value)
    number, found, month = np.nonzero(used)
    yield pa.RecordBatch.from_arrays(
        [
            *(pa.array(c.astype(np.int32)) for c in (number, found, month)), pa.array(change[used]),
            pa.array(least[number, found]), pa.array(most[number, found]),
        ],
        ["number", "bin", "month", "change", "least", "most"],
    )


def _rows_of_bins(batches: Iterator[pa.RecordBatch], cuts: list[np.ndarray], kept: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """The rows whose bin is ``kept``, with their bin."""
    widest = max(map(len, kept))
    wanted = np.array([np.pad(k, (0, widest - len(k))) for k in kept])
    for batch in batches:
        number, _, found = _bins(batch, cuts)
        yield batch.append_column("bin", pa.array(found)).filter(pa.array(wanted[number, found]))


def span_quantiles(spans: DataFrame, probs: Sequence[float]) -> dict:
    """Exact order statistics per metric and month of values that each hold for a span of months.

    ``spans`` has ``metric, value, valid_from, valid_to``: month starts, both included.
    Returns ``{(metric, month): [(lower, upper, fraction), ...]}``, the values on both sides
    of each wanted position.  Nulls are skipped, and months without a value are absent.

    Values are sorted into about ``BINS`` bins per metric.  Where a span begins and ends is
    counted per bin, which gives every bin's size in every month without a row per
    month.  Only the spans in bins that hold a wanted position are expanded.
    """
    spark = spans.sparkSession
    grid = [i / BINS for i in range(1, BINS)]
    known = spans.filter("value is not null")
    bounds, reach = {}, []
    for row in known.groupBy("metric").agg(
        F.percentile_approx("value", grid, 20 * BINS).alias("cuts"), F.min("valid_from").alias("begin"), F.max("valid_to").alias("end")
    ).collect():
        bounds[row["metric"]] = np.unique(row["cuts"])
        reach += row["begin"], row["end"]
    if not bounds:
        return {}
    names, cuts = list(bounds), list(bounds.values())
    months = [min(reach)]
    while months[-1] <= max(reach):
        months.append((months[-1] + dt.timedelta(days=31)).replace(day=1))
    # Metrics go to Python by number; comparing names there takes longer than the search.
    numbered = known.select(
        (F.array_position(F.array(*map(F.lit, names)), F.col("metric")) - 1).cast("int").alias("number"),
        F.col("value").cast("double").alias("value"), "valid_from", "valid_to",
    )
    # One row per metric, bin and month: bounded by the span in months.
    changes = (
        numbered.mapInArrow(
            lambda batches: _changes(batches, cuts, months), "number int, bin int, month int, change long, least double, most double"
        )
        .groupBy("number", "bin", "month")
        .agg(F.sum("change").alias("change"), F.min("least").alias("least"), F.max("most").alias("most"))
        .collect()
    )
    sizes = {metric: np.zeros((len(months), len(found) + 1), np.int64) for metric, found in bounds.items()}
    ranges: dict = {}
    for row in changes:
        metric = names[row["number"]]
        sizes[metric][row["month"], row["bin"]] += row["change"]
        least, most = ranges.get((metric, row["bin"]), (row["least"], row["most"]))
        ranges[metric, row["bin"]] = min(least, row["least"]), max(most, row["most"])

    wanted, places = {}, {}
    for metric, moves in sizes.items():
        for month, row in zip(months, moves.cumsum(axis=0)):
            upto, n = row.cumsum(), int(row.sum())
            for i, p in enumerate(probs if n else ()):
                position = (n - 1) * p
                lower = math.floor(position)
                for side, rank in enumerate((lower, min(lower + 1, n - 1))):
                    b = int(np.searchsorted(upto, rank, side="right"))
                    places[metric, month, i, side] = (metric, month, b, rank - int(upto[b] - row[b])), position - lower
                    wanted[places[metric, month, i, side][0]] = ranges[metric, b][0]
    # A bin of one value needs no look at its rows.
    open_places = [place for place in wanted if len(set(ranges[place[0], place[2]])) > 1]
    if open_places:
        ranks = F.broadcast(spark.createDataFrame(open_places, "metric string, month date, bin int, rank long"))
        kept = [np.zeros(len(found) + 1, bool) for found in cuts]
        for metric, _, b, _ in open_places:
            kept[names.index(metric)][b] = True
        binned = numbered.mapInArrow(
            lambda batches: _rows_of_bins(batches, cuts, kept), "number int, value double, valid_from date, valid_to date, bin int"
        ).withColumn("metric", F.array(*map(F.lit, names))[F.col("number")])
        cells = (
            binned.join(F.broadcast(ranks.select("metric", "month", "bin").distinct()), ["metric", "bin"])
            .filter("month between valid_from and valid_to")
            .groupBy("metric", "month", "bin", "value").agg(F.count(F.lit(1)).alias("copies"))
        )
        upto = F.sum("copies").over(Window.partitionBy("metric", "month", "bin").orderBy("value"))
        picked = cells.withColumn("upto", upto).join(ranks, ["metric", "month", "bin"]).filter("upto - copies <= rank and rank < upto")
        for row in picked.collect():
            wanted[row["metric"], row["month"], row["bin"], row["rank"]] = row["value"]
    found: dict = {}
    for (metric, month, _, side), (place, fraction) in places.items():
        if side == 0:
            found.setdefault((metric, month), []).append((wanted[place], None, fraction))
        else:
            found[metric, month][-1] = found[metric, month][-1][0], wanted[place], fraction
    return found


def approx_quantiles(
    df: DataFrame,
    column: str,
    probs: Sequence[float],
    group_cols: Sequence[str] = (),
    rank_error: float = 0.001,
) -> dict:
    """Quantile edges whose rank is within ``rank_error * n`` of the exact rank.

    One sketch aggregate (``percentile_approx`` with accuracy ``1/rank_error``,
    rounded up), merged map-side; memory per task is bounded by the accuracy,
    not by the data.  Same shape as ``exact_quantiles``.
    """
    group_cols = list(group_cols)
    accuracy = int(math.ceil(1.0 / rank_error)) * 2
    v = F.col(column).cast("double")
    rows = (
        df.select(*group_cols, v.alias("_v"))
        .filter(F.col("_v").isNotNull())
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("_n"),
            F.min("_v").alias("_min"),
            F.max("_v").alias("_max"),
            F.percentile_approx("_v", list(probs), accuracy).alias("_q"),
        )
        .collect()
    )
    return {
        tuple(r[c] for c in group_cols): {
            "n": r["_n"],
            "min": r["_min"],
            "max": r["_max"],
            "q": [float(x) for x in r["_q"]],
        }
        for r in rows
    }


def quartile_bucket(value, q1: float, q2: float, q3: float):
    """1 + [v > q1] + [v > q2] + [v > q3]; null for a null value.

    Intervals are right-closed and the first includes the minimum, so equal
    values always share a bucket, and equal edges are allowed.
    """
    v = F.col(value).cast("double") if isinstance(value, str) else value.cast("double")
    b = (
        F.lit(1)
        + (v > F.lit(q1)).cast("int")
        + (v > F.lit(q2)).cast("int")
        + (v > F.lit(q3)).cast("int")
    )
    return F.when(v.isNotNull(), b).cast("int")
