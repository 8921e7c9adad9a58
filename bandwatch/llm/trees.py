"""Sums over all subtrees of a forest held as a table of nodes, by parallel tree contraction."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bandwatch.session import materialize


def follow_pointers(links: DataFrame, sums: list[str] | None = None) -> DataFrame:
    """``links`` (node, next and the columns ``sums``; one row per node) with every ``next`` moved to the end of its chain.

    ``sums`` are added up along the way. Each round doubles the steps taken, so a chain of n links takes log2(n) rounds.
    Links must not form a loop.
    """
    sums = sums or []
    links = materialize(links.select("node", "next", *sums), "pointers")
    while True:
        further = links.select(F.col("node").alias("next"), F.col("next").alias("end"), *(F.col(s).alias(f"further_{s}") for s in sums))
        added = (F.when(F.col("end").isNull(), F.col(s)).otherwise(F.col(s) + F.col(f"further_{s}")).alias(s) for s in sums)
        moved = links.join(further, "next", "left")
        links = materialize(moved.select("node", F.coalesce("end", "next").alias("next"), *added, F.col("end").isNotNull().alias("moved")), "pointers")
        if links.filter("moved").isEmpty():
            return links.drop("moved")


def subtree_sums(tree: DataFrame, values: list[str]) -> DataFrame:
    """One row per node: ``node`` and the sums of ``values`` over its subtree, itself included.

    ``tree`` has one row per node: node, parent (null for a root), depth (greater than the parent's), n_children and the
    numeric ``values``. Rounds alternate two steps until no node is left. *Rake*: leaves hand their sums to their parents
    and go. *Compress*: every other node of each unary chain goes, and its sum moves to the link around it. A chain
    halves in each round, so even one of n nodes takes about log2(n) rounds, and the table shrinks with them. Expanding
    then gives every compressed node its sum from the node that it was linked to.
    """
    plus = lambda *columns: reduce(Column.__add__, (F.coalesce(c, F.lit(0)) for c in columns))
    parents = tree.select(F.col("node").alias("parent"), F.col("depth").alias("parent_depth"))
    live = tree.join(parents, "parent", "left").select(
        "node", "parent", "depth", "parent_depth", F.col("n_children").alias("kids"), *values, *(F.lit(0).cast("long").alias(f"link_{v}") for v in values))
    live = materialize(live, "nodes")
    bits = max(1, (live.agg(F.max("depth")).first()[0] or 0).bit_length())
    raked, compressed, turn = [], [], 0
    while not live.isEmpty():
        leaves = live.filter("kids = 0")
        raked.append(leaves.select("node", *values))
        handed = leaves.filter("parent is not null").groupBy(F.col("parent").alias("node")).agg(
            F.count("*").alias("gone"), *(F.sum(F.col(v) + F.col(f"link_{v}")).alias(f"more_{v}") for v in values))
        # two neighbours in a chain never go at once: of their depths, one has the bit and the other hasn't
        bit = lambda depth: F.shiftright(depth, turn % bits).bitwiseAND(1)
        goes = (F.col("kids") == 1) & F.col("parent").isNotNull() & (bit("depth") == 1) & (bit("parent_depth") == 0)
        rest = live.filter("kids > 0").join(handed, "node", "left").select(
            "node", "parent", "depth", "parent_depth", (F.col("kids") - F.coalesce("gone", F.lit(0))).alias("kids"),
            *(plus(v, f"more_{v}").alias(v) for v in values), *(f"link_{v}" for v in values))
        rest = materialize(rest.withColumn("goes", F.coalesce(goes, F.lit(False))), "raked")
        skipped = rest.filter("goes").select(
            F.col("node").alias("parent"), F.col("parent").alias("above"), F.col("parent_depth").alias("above_depth"),
            *(F.col(v).alias(f"own_{v}") for v in values), *(F.col(f"link_{v}").alias(f"above_{v}") for v in values))
        skips = F.col("above").isNotNull()
        live = materialize(rest.filter("not goes").join(skipped, "parent", "left").select(
            "node", F.coalesce("above", "parent").alias("parent"), "depth", F.coalesce("above_depth", "parent_depth").alias("parent_depth"), "kids", *values,
            *(plus(f"link_{v}", f"own_{v}", f"above_{v}").alias(f"link_{v}") for v in values),
            F.when(skips, F.col("parent")).alias("skipped"), *(F.when(skips, plus(f"link_{v}", f"own_{v}")).alias(f"skipped_{v}") for v in values)), "nodes")
        compressed.append(live.filter("skipped is not null").select(
            F.col("skipped").alias("node"), F.col("node").alias("next"), *(F.col(f"skipped_{v}").alias(v) for v in values)))
        turn += 1
    if not raked:
        return live.select("node", *values)
    raked = reduce(DataFrame.unionAll, raked)
    ends = follow_pointers(reduce(DataFrame.unionAll, compressed), values)
    below = raked.select(F.col("node").alias("next"), *(F.col(v).alias(f"below_{v}") for v in values))
    expanded = ends.join(below, "next").select("node", *((F.col(v) + F.col(f"below_{v}")).alias(v) for v in values))
    return raked.unionAll(expanded)
