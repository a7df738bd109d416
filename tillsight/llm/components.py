"""Connected components of a graph given as an edge table, by repeated contraction.

In each pass every node is replaced by the member of its neighbourhood
(itself included) that comes first in a pseudo-random order of the nodes.
Edges between replaced nodes form a smaller graph with the same components;
the node count shrinks by a constant factor per pass on average, whatever the
graph looks like, and a star of any size collapses at once.  The replacements
are then followed back from the last pass to the first.

Only grouping with map-side combination and equi-joins between written tables
are used, so Spark can split a node with very many edges over several tasks,
and no component is ever gathered in one place.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.common import written


def connected_components(edges: DataFrame) -> DataFrame:
    """Group the nodes of ``edges`` (columns ``a`` and ``b``, both bigint).

    Returns ``node, root``: one row per node that has an edge to another node;
    nodes of one component share ``root``, which is one of them (not
    necessarily the smallest).  Loops and edges with a null end are ignored.
    """
    current = written(_undirected(edges), "edges")
    passes: list[DataFrame] = []
    while not current.isEmpty():
        ends = current.select("a", "b").union(current.select("b", "a"))
        order = lambda c: F.struct(F.xxhash64(c, F.lit(len(passes))).alias("h"), c.alias("v"))
        chosen = (
            ends.groupBy(F.col("a").alias("node"))
            .agg(F.min(order(F.col("b"))).alias("other"))
            .select("node", F.least(order(F.col("node")), "other")["v"].alias("root"))
        )
        chosen = written(chosen, "replaced")
        passes.append(chosen)
        left = chosen.toDF("a", "ra")
        right = chosen.toDF("b", "rb")
        joined = current.join(left, "a").join(right, "b")
        current = written(_undirected(joined.select(F.col("ra").alias("a"), F.col("rb").alias("b"))), "edges")
    if not passes:
        return edges.sparkSession.createDataFrame([], "node bigint, root bigint")
    result = passes.pop()
    while passes:
        later = result.select(F.col("node").alias("root"), F.col("root").alias("later"))
        result = (
            passes.pop().join(later, "root", "left")
            .select("node", F.coalesce("later", "root").alias("root"))
        )
    return result


def _undirected(edges: DataFrame) -> DataFrame:
    a, b = F.col("a"), F.col("b")
    return edges.where(a != b).select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct()


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the classes of ``a[i]`` and ``b[i]`` within one task's arrays.

    ``labels[x]`` is the smallest position in the class of ``x``.
    """
    while True:
        x, y = labels[a], labels[b]
        differ = x != y
        if not differ.any():
            return labels
        a, b, x, y = a[differ], b[differ], x[differ], y[differ]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while True:
            further = labels[labels]
            if np.array_equal(further, labels):
                break
            labels = further
