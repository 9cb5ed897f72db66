"""Connected components of a graph given by its edges, kept in Spark throughout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levelwatch.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """node and component (the smallest node reachable) for every node of edges ``a``, ``b``.

    Each round hands a node the smallest label around it, then the label of that label,
    so chains shorten by half and a star needs two rounds.
    """
    both = materialize(edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).where("a <> b").distinct())
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("a"), F.min("b")).alias("component")))
    while True:
        around = (both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near"))
                  .join(labels, F.col("a") == F.col("node")).select("node", "component", F.least("near", "component").alias("near")))
        jump = labels.select(F.col("node").alias("near"), F.col("component").alias("far"))
        after = materialize(around.join(jump, "near").select("node", F.least("near", "far").alias("new"), "component"))
        changed = after.where("new <> component").limit(1).count()
        labels = after.select("node", F.col("new").alias("component"))
        if not changed:
            return labels
