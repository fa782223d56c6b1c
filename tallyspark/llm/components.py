"""Connected components of a graph given as pairs of 64-bit vertex numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.common import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """(vertex, component) for every vertex of ``edges`` (a, b); a component is named by one of its vertices.

    Each round merges every vertex into its neighbour that comes first in an
    order drawn anew for the round, which leaves a fraction of the vertices
    whatever the graph's shape, so the rounds grow with the logarithm of its size.
    """
    edges, labels, turn = staged(edges.where("a <> b").distinct(), "components"), None, 0
    while not edges.isEmpty():
        order = lambda v: F.struct(F.xxhash64(v, F.lit(turn)).alias("at"), F.col(v).alias("v"))
        both = edges.union(edges.select("b", "a"))
        # Own place and the neighbours' best: pre-aggregated, so a vertex with many neighbours costs one row a task.
        merged = staged(both.groupBy("a").agg(F.min(order("b")).alias("best"))
                        .select(F.col("a").alias("vertex"), F.least(order("a"), "best")["v"].alias("into")), "components")
        ends = [merged.select(F.col("vertex").alias(x), F.col("into").alias(f"{x}_into")) for x in "ab"]
        edges = staged(edges.join(ends[0], "a").join(ends[1], "b").select(F.col("a_into").alias("a"), F.col("b_into").alias("b"))
                       .where("a <> b").distinct(), "components")
        if labels is None:
            labels = merged.select("vertex", F.col("into").alias("component"))
        else:
            step = merged.select(F.col("vertex").alias("component"), "into")
            labels = staged(labels.join(step, "component", "left").select("vertex", F.coalesce("into", "component").alias("component")), "components")
        turn += 1
    return labels if labels is not None else edges.selectExpr("a AS vertex", "b AS component")
