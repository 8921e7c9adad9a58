"""Near-duplicate embeddings by tiled comparison in principal-component order.

Vectors are scaled to length one and turned so that the directions of most variance come first. A tile of pairs adds up
those leading products and bounds the rest by the product of the vectors' remaining lengths; only pairs that could still
reach the threshold are carried on. Every pair of different vectors is covered; equal vectors are compared once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bandwatch.llm.components import connected_components
from bandwatch.llm.sampling import bounded_sample
from bandwatch.llm.vectors import matrix, usable
from bandwatch.session import materialize

#: Float rounding in the tiles; pairs this close to the threshold are decided in double precision.
SLACK = 1e-4


def principal_axes(sample: np.ndarray) -> np.ndarray:
    """Orthogonal axes of ``sample`` by falling variance. Any axes give right results; good ones let pairs end early."""
    return np.linalg.eigh(sample.T @ sample)[1][:, ::-1]


def linked_pairs(left: np.ndarray, right: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of unit rows with a cosine of at least ``threshold``."""
    dims = left.shape[1]
    stages = sorted({min(dims, max(1, dims * k // 8)) for k in (3, 5, 8)})
    rest = lambda x, k: np.sqrt(np.maximum((x[:, k:] ** 2).sum(1), 0))
    head = lambda x, k: np.column_stack([x[:, :k], rest(x, k)]).astype(np.float32)
    # the remaining lengths ride along as one more dimension: the product is the bound itself
    i, j = np.nonzero(head(left, stages[0]) @ head(right, stages[0]).T >= threshold - SLACK)
    for done in stages[1:]:
        keep = [np.zeros(0, bool)]
        a, b = head(left, done), head(right, done)
        for start in range(0, len(i), 100_000):
            part = slice(start, start + 100_000)
            keep.append(np.einsum("nd,nd->n", a[i[part]], b[j[part]]) >= threshold - SLACK)
        keep = np.concatenate(keep)
        i, j = i[keep], j[keep]
    exact = [np.zeros(0, bool)]
    for start in range(0, len(i), 100_000):
        part = slice(start, start + 100_000)
        exact.append(np.einsum("nd,nd->n", left[i[part]], right[j[part]]) >= threshold)
    exact = np.concatenate(exact)
    return i[exact], j[exact]


def unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``root`` (each item's smallest known group member) after joining the groups of ``a`` and ``b`` pairwise."""
    while True:
        ra, rb = root[a], root[b]
        if (ra == rb).all():
            return root
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while (root != root[root]).any():
            root = root[root]


def vector_duplicates(rows: DataFrame, threshold: float = 0.9, block_rows: int = 4096, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """One row per vector: its long key, ``n_links``, ``component_id`` and ``kept``.

    Vectors with a cosine of at least ``threshold`` are linked; ``component_id`` is the smallest key reachable over
    links, and the vector with that key is ``kept``. Vectors that are null, empty, zero or hold a null or non-finite
    component are linked with nothing, nor are vectors of different lengths linked. Repeated rows are vectors of their own:
    each gives one row and counts as a link of the others. Rows with one key should hold one vector.
    """
    wide = F.when(usable(F.col(vector).cast("array<double>")), F.col(vector).cast("array<double>"))
    hashes = [F.when(wide.isNotNull(), h).alias(f"h{n}") for n, h in enumerate((F.xxhash64(wide), F.xxhash64(F.lit(1), wide)), start=1)]
    ids = materialize(rows.select(F.col(key).cast("long").alias("id"), *hashes, wide.alias("vector")), "vectors")
    vectors, ids = ids.filter("vector is not null"), ids.select("id", "h1", "h2")
    same = materialize(vectors.groupBy("h1", "h2").agg(F.min("id").alias("first"), F.count("*").alias("copies")), "distinct_vectors")
    firsts = vectors.join(same.withColumnRenamed("first", "id"), ["id", "h1", "h2"]).dropDuplicates(["h1", "h2"])
    distinct = firsts.select("id", "vector", "copies", F.size("vector").alias("dims"))
    sample = bounded_sample(distinct, "id", 5_000).select("vector", "dims").toPandas()
    axes = {int(d): principal_axes(matrix(g["vector"])) for d, g in sample.groupby("dims")}

    blocks = max(1, -(-same.count() // block_rows))
    block = F.pmod(F.xxhash64(F.lit("block"), "id"), F.lit(blocks)).cast("int")
    placed = distinct.select("*", block.alias("block"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        low, high, dims = group["low"].iloc[0], group["high"].iloc[0], int(group["dims"].iloc[0])
        group = group.sort_values(["block", "id"])
        x = matrix(group["vector"])
        x /= np.abs(x).max(1, keepdims=True)  # components near the limits of doubles square safely
        x = x / np.linalg.norm(x, axis=1, keepdims=True) @ axes.get(dims, np.eye(dims))
        copies = group["copies"].to_numpy()
        n, split = len(group), int((group["block"] == low).sum())
        root, links = np.arange(n), np.zeros(n)
        for start in range(0, split, 512):
            end = min(split, start + 512)
            first = start if low == high else split
            i, j = linked_pairs(x[start:end], x[first:], threshold)
            i, j = i + start, j + first
            i, j = i[i < j], j[i < j]
            links += np.bincount(i, copies[j], n) + np.bincount(j, copies[i], n)
            root = unite(root, i, j)
        ids = group["id"].to_numpy()
        found = links > 0
        return pd.DataFrame({"a": ids[found], "b": ids[root[found]], "links": links[found].astype("int64")})

    cells = placed.select("id", "vector", "copies", "dims", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    found = materialize(cells.groupBy("low", "high", "dims").applyInPandas(compare, "a long, b long, links long"), "vector_links")
    components = connected_components(found)
    links = found.groupBy("a").agg(F.sum("links").alias("links"))
    classes = same.join(links, F.col("first") == F.col("a"), "left").join(components, F.col("first") == F.col("node"), "left")
    classes = materialize(classes.select("h1", "h2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                                         F.coalesce("component", "first").alias("component_id")), "vector_classes")
    out = ids.join(classes, ["h1", "h2"], "left")
    component = F.coalesce("component_id", "id")
    return out.select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), component.alias("component_id"), (F.col("id") == component).alias("kept"))
