"""Connected components of a graph that is held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidtally.llm.common import settled


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (a, b) can reach: node, component.

    Every round takes the smallest component among a node's neighbours and then that component's own, so
    chains shorten by half or more; it ends when nothing changes."""
    both = settled(edges.select("a", "b").union(edges.select("b", "a")).distinct())
    labels = settled(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b"))
                     .select("node", F.least("node", "b").alias("component")))
    while True:
        near = (both.join(labels, both.b == labels.node).groupBy(F.col("a").alias("node"))
                .agg(F.min("component").alias("near")))
        lower = settled(labels.join(near, "node").select("node", F.least("component", "near").alias("next"), "component"))
        up = lower.select(F.col("node").alias("next"), F.col("next").alias("further"))
        labels = settled(lower.join(up, "next").select("node", F.col("further").alias("component"),
                                                       (F.col("further") != F.col("component")).alias("moved")))
        if not labels.where("moved").limit(1).count():
            return labels.select("node", "component")
        labels = labels.drop("moved")
