"""K-means clusters of customers on standardised recency, frequency and mean spend.

Each metric is standardised to mean 0 and population standard deviation 1
(a zero deviation leaves it 0).  Spark MLlib's ``KMeans`` (k-means|| start,
fixed seed) finds the clusters; a few Lloyd passes written as DataFrame
aggregates then make sure that every customer sits at its nearest centroid
(ties to the lower cluster number) and every centroid is the mean of its
members.  Each pass is one grouped aggregate with four groups; the centroids
(k x 3 numbers) are the only values that reach the Spark driver.
"""

from __future__ import annotations

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark import StorageLevel

log = logging.getLogger(__name__)

FEATURES = ("recency", "frequency", "monetary_avg")


def _nearest(centers, cols):
    """(cluster, squared distance) of the nearest centre; ties go to the lower index."""
    d2 = []
    for c in centers:
        d = None
        for col, v in zip(cols, c):
            term = (F.col(col) - F.lit(float(v))) * (F.col(col) - F.lit(float(v)))
            d = term if d is None else d + term
        d2.append(d)
    best_i = F.lit(0)
    best_d = d2[0]
    for i in range(1, len(d2)):
        closer = d2[i] < best_d
        best_i = F.when(closer, F.lit(i)).otherwise(best_i)
        best_d = F.when(closer, d2[i]).otherwise(best_d)
    return best_i, best_d


def kmeans_clusters(rfm: DataFrame, k: int = 4, seed: int = 42, max_refine: int = 50):
    """Cluster customers; returns ``(assignments, centroids)``.

    ``assignments``: customer_id, cluster, distance (in standardised units).
    ``centroids``: cluster, customers, and the centroid in original units.
    """
    spark = rfm.sparkSession
    data = rfm.filter(
        F.col("recency").isNotNull() & F.col("frequency").isNotNull() & F.col("monetary_avg").isNotNull()
    ).select("customer_id", *[F.col(c).cast("double").alias(c) for c in FEATURES])
    stats = data.agg(
        *[F.avg(c).alias(f"mean_{c}") for c in FEATURES],
        *[F.stddev_pop(c).alias(f"std_{c}") for c in FEATURES],
    ).first()
    scaled_cols = [f"z_{c}" for c in FEATURES]
    scaled = data.select(
        "customer_id",
        *[
            (
                (F.col(c) - F.lit(stats[f"mean_{c}"])) / F.lit(stats[f"std_{c}"])
                if stats[f"std_{c}"]
                else F.lit(0.0)
            ).alias(f"z_{c}")
            for c in FEATURES
        ],
    ).persist(StorageLevel.MEMORY_AND_DISK)
    vectors = VectorAssembler(inputCols=scaled_cols, outputCol="features").transform(scaled)
    model = KMeans(k=k, seed=seed, maxIter=100, tol=1e-12, initMode="k-means||").fit(vectors)
    centers = [list(map(float, c)) for c in model.clusterCenters()]

    # Lloyd passes until assignments are stable: centroid = mean of members.
    for _ in range(max_refine):
        cluster, _d2 = _nearest(centers, scaled_cols)
        means = (
            scaled.select(cluster.alias("cluster"), *scaled_cols)
            .groupBy("cluster")
            .agg(*[F.avg(c).alias(c) for c in scaled_cols])
            .collect()
        )
        new_centers = [list(c) for c in centers]
        for row in means:
            new_centers[row["cluster"]] = [row[c] for c in scaled_cols]
        shift = max(abs(a - b) for ca, cb in zip(centers, new_centers) for a, b in zip(ca, cb))
        centers = new_centers
        if shift == 0.0:
            break
    cluster, d2 = _nearest(centers, scaled_cols)
    assignments = scaled.select(
        "customer_id", cluster.cast("int").alias("cluster"), F.sqrt(d2).alias("distance")
    )
    sizes = {r["cluster"]: r["count"] for r in assignments.groupBy("cluster").count().collect()}
    rows = []
    for i, c in enumerate(centers):
        original = [
            z * (stats[f"std_{f}"] or 0.0) + stats[f"mean_{f}"] for z, f in zip(c, FEATURES)
        ]
        rows.append((i, int(sizes.get(i, 0)), *original))
    centroids = spark.createDataFrame(
        rows, "cluster int, customers long, recency double, frequency double, monetary_avg double"
    )
    return assignments, centroids
