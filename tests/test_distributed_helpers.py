"""Distributed helpers checked against brute force on small made-up tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillsight.operators.clustering import kmeans_clusters
from tillsight.operators.quantiles import exact_quantiles
from tillsight.operators.ranking import with_global_row_number


def test_exact_quantiles_match_numpy_with_ties_and_groups(spark):
    rng = np.random.default_rng(3)
    rows = []
    for g in range(3):
        vals = np.concatenate([rng.integers(0, 5, 400), rng.normal(50, 10, 300), [7.0] * 500])
        rows += [(g, float(v)) for v in vals]
    rows += [(1, None)] * 20
    df = spark.createDataFrame(rows, "g int, v double").repartition(7)
    probs = [0.25, 0.5, 0.75, 0.0, 1.0]
    got = exact_quantiles(df, "v", probs, ["g"], accuracy=1000)
    for g in range(3):
        vals = np.array([v for gg, v in rows if gg == g and v is not None])
        want = np.percentile(vals, [p * 100 for p in probs], method="linear")
        assert got[(g,)]["n"] == len(vals)
        assert got[(g,)]["q"] == pytest.approx(list(want), rel=1e-12, abs=1e-12)


def test_global_row_number_equals_sorted_position(spark):
    rng = np.random.default_rng(5)
    rows = [(int(i), float(rng.integers(0, 20))) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, v double").repartition(9)
    numbered, n = with_global_row_number(df, [F.desc("v"), F.asc("id")], name="rank")
    assert n == len(rows)
    got = {r.id: r.rank for r in numbered.collect()}
    want = {row[0]: i + 1 for i, row in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])))}
    assert got == want


def test_kmeans_assignments_are_nearest_and_centroids_are_means(spark):
    # Made-up customers in four loose groups, with repeated points.
    rng = np.random.default_rng(9)
    rows = []
    cid = 0
    for center in ((5, 1, 20.0), (200, 2, 50.0), (30, 20, 80.0), (400, 1, 500.0)):
        for _ in range(60):
            rows.append((cid, int(center[0] + rng.integers(0, 10)), int(center[1] + rng.integers(0, 3)), float(center[2] + rng.normal(0, 5))))
            cid += 1
    rows += [(cid + i, 5, 1, 20.0) for i in range(5)]
    df = spark.createDataFrame(rows, "customer_id long, recency long, frequency long, monetary_avg double")
    assignments, centroids = kmeans_clusters(df, k=4, seed=42)
    a = {r.customer_id: (r.cluster, r.distance) for r in assignments.collect()}
    x = np.array([[r[1], r[2], r[3]] for r in rows], dtype=float)
    z = (x - x.mean(axis=0)) / x.std(axis=0)
    labels = np.array([a[r[0]][0] for r in rows])
    assert set(labels) == {0, 1, 2, 3}
    centers = np.array([z[labels == k].mean(axis=0) for k in range(4)])
    d = np.sqrt(((z[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2))
    assert np.all(labels == d.argmin(axis=1))
    assert [a[r[0]][1] for r in rows] == pytest.approx(list(d[np.arange(len(rows)), labels]), abs=1e-6)
    cent = {r.cluster: r for r in centroids.collect()}
    for k in range(4):
        assert cent[k].recency == pytest.approx(x[labels == k, 0].mean(), rel=1e-6)
        assert cent[k].customers == int((labels == k).sum())
