"""Approximate nearest neighbours over robustly pruned directed graphs, one per shard of the vectors.

A shard is small enough to compare each of its vectors with all others in a few matrix products. Of its nearest ones a
vector keeps the edges that robust pruning leaves: a neighbour goes if a nearer one lies much closer to it. Queries walk
each shard's graph with a beam, from the entry points nearest to them, and the shards' answers are merged.
"""

from __future__ import annotations

import pickle

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bandwatch.llm.vectors import matrix, usable_vectors
from bandwatch.session import materialize


class Graph:
    """``edges[i]`` are the out-neighbours of row i of ``x``; unused places repeat i itself."""

    def __init__(self, x: np.ndarray, degree: int = 32, near: int = 64, slack: float = 1.2, seed: int = 3) -> None:
        self.x = x.astype(np.float32)
        n = len(x)
        self.degree = min(degree, max(1, n - 1))
        self.edges = np.empty((n, self.degree), np.int32)
        norms = np.einsum("nd,nd->n", self.x, self.x)
        near = min(near, n)
        for rows in np.array_split(np.arange(n), max(1, n // 512)):
            far = norms - 2 * (self.x[rows] @ self.x.T)
            self.edges[rows] = self.prune(rows, np.argpartition(far, near - 1, 1)[:, :near], slack)
        self.link_back(np.arange(n), slack)
        self.entries = self.entry_points(np.random.default_rng(seed).permutation(n))

    def entry_points(self, order: np.ndarray) -> np.ndarray:
        """Rows, taken in the given order, from which every row can be reached: clusters far from all others have their own."""
        reached = np.zeros(len(order), bool)
        step = max(1, int(4 * len(order) ** 0.5))
        entries = order[:0]
        while len(left := order[~reached[order]]):
            ends = left[:step] if not len(entries) else left[: max(1, len(left) // 16)]
            entries = np.append(entries, ends)
            while len(ends):
                reached[ends] = True
                ends = np.unique(self.edges[ends])
                ends = ends[~reached[ends]]
        return entries

    def distances(self, queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Squared distances of each query to its own list of rows."""
        near = self.x[rows]
        near -= queries[:, None, :]
        return np.einsum("bkd,bkd->bk", near, near)

    def search(self, queries: np.ndarray, beam: int, width: int = 4) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` nearest rows met by a greedy walk for each query, nearest first, with squared distances.

        Every step expands the ``width`` nearest rows not yet expanded, until none in the beam is left.
        """
        b, n = len(queries), len(self.x)
        beam = min(beam, n)
        at = np.arange(b)[:, None]
        starts = self.x[self.entries]
        far = np.einsum("nd,nd->n", starts, starts) - 2 * (queries @ starts.T)
        first = min(8, len(starts), beam)
        ids = np.zeros((b, beam), np.int64)
        ids[:, :first] = self.entries[np.argpartition(far, first - 1, 1)[:, :first]]
        far = np.full((b, beam), np.inf, np.float32)
        far[:, :first] = self.distances(queries, ids[:, :first])
        seen = np.zeros((b, n), bool)
        seen[at, ids[:, :first]] = True
        open_ = np.isfinite(far)
        while open_.any():
            order = np.argpartition(np.where(open_, far, np.inf), min(width, beam - 1), 1)[:, :width]
            live = np.take_along_axis(open_, order, 1)
            np.put_along_axis(open_, order, False, 1)
            going = np.flatnonzero(live.any(1))
            new = np.where(live[going][:, :, None], self.edges[ids[going[:, None], order[going]]], -1).reshape(len(going), -1)
            new = np.sort(np.where(seen[going[:, None], new], -1, new), 1)
            fresh = new >= 0
            fresh[:, 1:] &= new[:, 1:] != new[:, :-1]
            # only rows not met before are measured
            query, place = np.nonzero(fresh)
            rows = new[query, place]
            query = going[query]
            seen[query, rows] = True
            apart = self.x[rows] - queries[query]
            gap = np.full((b, new.shape[1]), np.inf, np.float32)
            gap[query, place] = np.einsum("kd,kd->k", apart, apart)
            met = np.zeros(gap.shape, np.int64)
            met[query, place] = rows
            ids, far, open_ = np.hstack([ids, met]), np.hstack([far, gap]), np.hstack([open_, np.isfinite(gap)])
            keep = np.argpartition(far, beam - 1, 1)[:, :beam]
            ids, far, open_ = (np.take_along_axis(a, keep, 1) for a in (ids, far, open_))
        order = np.argsort(far, 1, kind="stable")
        return np.take_along_axis(ids, order, 1), np.take_along_axis(far, order, 1)

    def prune(self, rows: np.ndarray, candidates: np.ndarray, relaxed: float) -> np.ndarray:
        """Up to ``degree`` diverse neighbours for each row, out of its candidates."""
        candidates = np.sort(candidates, 1)
        far = self.distances(self.x[rows], candidates)
        far[candidates == rows[:, None]] = np.inf
        far[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = np.inf
        order = np.argsort(far, 1)[:, : 3 * self.degree]
        candidates, far = np.take_along_axis(candidates, order, 1), np.take_along_axis(far, order, 1)
        x = self.x[candidates]
        norms = np.einsum("bkd,bkd->bk", x, x)
        between = norms[:, :, None] + norms[:, None, :] - 2 * (x @ x.transpose(0, 2, 1))
        kept = np.repeat(rows[:, None], self.degree, 1)
        at = np.arange(len(rows))
        for place in range(self.degree):
            best = far.argmin(1)
            live = np.isfinite(far[at, best])
            if not live.any():
                break
            kept[live, place] = candidates[live, best[live]]
            far[live[:, None] & (relaxed * relaxed * between[at, best] <= far)] = np.inf
            far[at, best] = np.inf
        return kept

    def link_back(self, rows: np.ndarray, relaxed: float) -> None:
        """Offers every row as a neighbour to the neighbours it chose."""
        ends, starts = self.edges[rows].ravel(), np.repeat(rows, self.degree)
        order = np.argsort(ends, kind="stable")
        ends, starts = ends[order], starts[order]
        first = np.flatnonzero(np.append(True, ends[1:] != ends[:-1]))
        targets, counts = ends[first], np.diff(np.append(first, len(ends)))
        place = np.arange(len(ends)) - np.repeat(first, counts)
        room = 2 * self.degree
        offered = np.repeat(targets[:, None], room, 1)
        fits = place < room
        offered[np.repeat(np.arange(len(targets)), counts)[fits], place[fits]] = starts[fits]
        for part in np.array_split(np.arange(len(targets)), max(1, len(targets) // 512)):
            own = targets[part]
            self.edges[own] = self.prune(own, np.hstack([self.edges[own], offered[part]]), relaxed)


def nearest_neighbours(rows: DataFrame, queries: DataFrame, k: int = 10, beam: int = 192, shard_rows: int = 16384,
                       query_rows: int = 2048, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest of ``rows`` found for each of ``queries`` (same columns): query_id, rank from 1, key, score.

    ``score`` is the Euclidean distance in double precision; ties go to the smaller key, and a query never finds its own
    key. Vectors that are null, empty, zero or hold a null or non-finite component take no part, and only vectors of
    equal length are compared. Equal vectors are one node of the graph, whatever their number. Repeated rows count once;
    rows with one key should hold one vector. Every block of queries
    meets every shard as a row of its own, so neither side is ever held whole and the searches spread over all tasks.
    """
    vectors = usable_vectors(rows, key, vector)
    shards = max(1, -(-vectors.count() // shard_rows))
    sharded = vectors.select("id", "vector", F.size("vector").alias("dims"), F.pmod(F.xxhash64(F.lit("shard"), "id"), F.lit(shards)).alias("shard"))

    def build(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("id").drop_duplicates("id")
        distinct, which = np.unique(matrix(group["vector"]), axis=0, return_inverse=True)
        order = np.argsort(which.ravel(), kind="stable")
        starts = np.searchsorted(which.ravel()[order], np.arange(len(distinct) + 1))
        graph = Graph(distinct)
        # single-precision vectors are held once
        exact = None if np.array_equal(graph.x, distinct) else distinct
        index = (graph, exact, group["id"].to_numpy()[order], starts)
        return pd.DataFrame({"dims": group["dims"].iloc[:1], "shard": group["shard"].iloc[:1], "index": [pickle.dumps(index)]})

    graphs = materialize(sharded.groupBy("dims", "shard").applyInPandas(build, "dims int, shard long, index binary"), "graphs")
    asked = usable_vectors(queries, key, vector)
    blocks = max(1, -(-asked.count() // query_rows))
    block = F.pmod(F.xxhash64(F.lit("query"), "id"), F.lit(blocks)).cast("int")
    asked = asked.groupBy(F.size("vector").alias("dims"), block.alias("block")).agg(F.collect_list(F.struct("id", "vector")).alias("queries"))
    graphs = graphs.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    asked = asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<long>")))

    def search(batches):
        for batch in batches:
            for packed, own in zip(batch["index"], batch["queries"], strict=True):
                graph, exact, ids, starts = pickle.loads(packed)
                distinct = graph.x if exact is None else exact
                own = list({q["id"]: q for q in own}.values())
                asked_ids = np.array([q["id"] for q in own])
                x = np.array([q["vector"] for q in own], float)
                for part in np.array_split(np.arange(len(x)), max(1, len(x) // 256)):
                    near, far = graph.search(x[part].astype(np.float32), max(beam, k + 1))
                    found = []
                    for i, nodes in zip(part, np.where(np.isfinite(far), near, -1), strict=True):
                        nodes = nodes[nodes >= 0]
                        score = np.sqrt(((distinct[nodes] - x[i]) ** 2).sum(1))
                        order = np.lexsort([nodes, score])[: 2 * k + 2]
                        hits = [(score[o], v) for o in order for v in ids[starts[nodes[o]] : starts[nodes[o] + 1]][: k + 1].tolist() if v != asked_ids[i]]
                        found += [(int(asked_ids[i]), v, float(s)) for s, v in sorted(hits)[:k]]
                    yield pd.DataFrame(found, columns=["query_id", "id", "score"]).astype({"query_id": "int64", "id": "int64", "score": float})

    found = graphs.join(asked, ["dims", "shard", "block"]).select("index", "queries").mapInPandas(search, "query_id long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return found.select("query_id", rank.alias("rank"), F.col("id").alias(key), "score").filter(F.col("rank") <= k)
