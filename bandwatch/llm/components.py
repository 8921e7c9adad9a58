"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bandwatch.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` (a long, b long) as one row per linked node: node, component (the smallest node reachable).

    Each round, every node joins the neighbour with the smallest hash, if that is below its own, and the graph shrinks
    to the nodes joined. The hash order makes long chains shrink by a constant factor per round. Every round's tables
    are written to the shared checkpoint folder, so a lost executor costs one round at most. Loops and repeated links
    change nothing; null ends are ignored; a table without links gives an empty result.
    """
    edges = materialize(links.filter("a != b").select("a", "b").distinct(), "links")
    order = lambda node: F.xxhash64(F.lit("component"), node)
    labels = None
    while not edges.isEmpty():
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.min_by("b", order("b")).alias("b"))
        joined = F.when(order("b") < order("a"), F.col("b")).otherwise(F.col("a"))
        step = materialize(nearest.select(F.col("a").alias("node"), joined.alias("root")), "roots")
        if labels is None:
            labels = step
        else:
            further = step.select(F.col("node").alias("root"), F.col("root").alias("next"))
            labels = labels.join(further, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
            labels = materialize(labels, "labels")
        left, right = (step.select(F.col("node").alias(end), F.col("root").alias(f"{end}_root")) for end in ("a", "b"))
        shrunk = edges.join(left, "a").join(right, "b").select(F.col("a_root").alias("a"), F.col("b_root").alias("b"))
        edges = materialize(shrunk.filter("a != b").distinct(), "links")
    if labels is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    smallest = materialize(labels.groupBy("root").agg(F.min("node").alias("component")), "components")
    return labels.join(smallest, "root").select("node", "component")
