"""The trie of conversation prefixes: which openings do conversations share, and how many tokens would sharing them save?

A node stands for a sequence of turns with which at least one conversation starts. Turns are reduced to digests, and a
running hash along each conversation names its prefixes. Conversations may be of any length: their turns are sorted over
all partitions, and every partition hands on how far the conversation that crosses its end has come.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bandwatch.llm.hashing import continued, prefix_hashes, without_last
from bandwatch.llm.mixing import word_count
from bandwatch.llm.trees import subtree_sums
from bandwatch.session import materialize

ROOT = bytes(16)
#: So many conversation ids are joined to one text at a time.
IDS = 10_000


def turn_digests(conversations: DataFrame) -> DataFrame:
    """Turns without their texts: conv_id, turn, role, ``words`` and two 64-bit digests of role and text. Nulls count as empty."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    return conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), word_count(F.col("text")).alias("words"),
        F.xxhash64(role, text).alias("low"), F.xxhash64(F.lit("high"), role, text).alias("high"))


def _pairs(batch: pa.RecordBatch, *names: str) -> np.ndarray:
    return np.stack([batch.column(n).to_numpy() for n in names], 1).view(np.uint64)


def _keys(hashes: np.ndarray) -> pa.Array:
    """Pairs of 64-bit hashes as 16-byte keys."""
    offsets = np.arange(0, 16 * len(hashes) + 1, 16, dtype=np.int32)
    return pa.Array.from_buffers(pa.binary(), len(hashes), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(hashes))])


def prefixes(turns: DataFrame) -> DataFrame:
    """``turns`` (as from ``turn_digests``) with ``depth``, its place in the conversation from 1, and the keys ``node`` and
    ``parent`` of the prefixes that end with it and before it.

    Turns stand in the order of ``turn``, null first; those that share a number are ordered by role and digest.
    """
    order = ["conv_id", "turn", "role", "low", "high"]
    schema = "part int, conv_id long, words long, low long, high long, place long, run_low long, run_high long"

    def run(batches):
        part = TaskContext.get().partitionId()
        conv, place, run = None, 0, np.zeros((1, 2), np.uint64)
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, values = batch.column("conv_id").to_numpy(), _pairs(batch, "low", "high")
            starts = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
            places = np.arange(1, len(ids) + 1) - np.repeat(starts, np.diff(np.append(starts, len(ids))))
            runs = prefix_hashes(values, starts)
            if ids[0] == conv:
                own = int(np.append(starts, len(ids))[1])
                runs[:own] = continued(run, runs[:own], places[:own])
                places[:own] += place
            conv, place, run = ids[-1], places[-1], runs[-1:].copy()
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(ids), part, np.int32)), *(batch.column(c) for c in ("conv_id", "words", "low", "high")),
                 pa.array(places), *(pa.array(np.ascontiguousarray(r).view(np.int64)) for r in runs.T)],
                [f.split()[0] for f in schema.split(", ")])

    ordered = turns.repartitionByRange(*order).sortWithinPartitions(*order)
    runs = materialize(ordered.select("conv_id", "words", "low", "high").mapInArrow(run, schema), "turns")
    # one row per partition: the conversation it begins with, and how far the one it ends with has come
    last = F.max(F.struct("conv_id", "place", "run_low", "run_high")).alias("last")
    carried, conv, place, before = {}, None, 0, np.zeros((1, 2), np.uint64)
    for row in runs.groupBy("part").agg(F.min("conv_id").alias("first"), last).orderBy("part").collect():
        end = np.array([[row.last.run_low, row.last.run_high]]).view(np.uint64)
        goes_on = row.first == conv
        if goes_on:
            carried[row.part] = (conv, place, before)
        if goes_on and row.last.conv_id == conv:
            place, before = place + row.last.place, continued(before, end, np.array([row.last.place]))
        else:
            conv, place, before = row.last.conv_id, row.last.place, end
    shared = turns.sparkSession.sparkContext.broadcast(carried)

    def name(batches):
        for batch in batches:
            parts, ids, places = (batch.column(c).to_numpy().copy() for c in ("part", "conv_id", "place"))
            hashes = _pairs(batch, "run_low", "run_high")
            for part in np.unique(parts):
                conv, place, before = shared.value.get(int(part), (None, 0, None))
                if conv is not None:
                    on = np.flatnonzero((parts == part) & (ids == conv))
                    hashes[on] = continued(before, hashes[on], places[on])
                    places[on] += place
            parents = without_last(hashes, _pairs(batch, "low", "high"))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("conv_id", "words", "low", "high")), pa.array(places), _keys(hashes), _keys(parents)],
                ["conv_id", "words", "low", "high", "depth", "node", "parent"])

    return runs.mapInArrow(name, "conv_id long, words long, low long, high long, depth long, node binary, parent binary")


def ids_digests(ends: DataFrame) -> DataFrame:
    """``ends`` (node, conv_id) as one row per node: the SHA-256 of its decimal ids, ascending and joined by commas.

    Ids are sorted and joined over all partitions, however many belong to one node; only hashing, which must go in order,
    takes a node's joined texts in one task, and that reads them one by one.
    """
    def join(batches):
        for batch in batches:
            nodes, ids = batch.column("node").to_pylist(), batch.column("conv_id").to_pylist()
            cuts = [i for i in range(len(ids)) if not i % IDS or nodes[i] != nodes[i - 1]]
            spans = list(zip(cuts, [*cuts[1:], len(ids)], strict=True))
            yield pa.RecordBatch.from_arrays(
                [pa.array([nodes[a] for a, _ in spans], pa.binary()), pa.array([ids[a] for a, _ in spans], pa.int64()),
                 pa.array([",".join(map(str, ids[a:b])) for a, b in spans], pa.string())], ["node", "first", "ids"])

    def digest(batches):
        node, state = None, None
        for batch in batches:
            done = []
            for own, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist(), strict=True):
                if own == node:
                    state.update(b",")
                else:
                    done += [(node, state.hexdigest())] if state else []
                    node, state = own, sha256()
                state.update(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in done], pa.binary()), pa.array([d for _, d in done], pa.string())], ["node", "ends_sha256"])
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([state.hexdigest()])], ["node", "ends_sha256"])

    order = ["node", "conv_id"]
    joined = ends.select(*order).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(join, "node binary, first long, ids string")
    return joined.repartition("node").sortWithinPartitions("node", "first").select("node", "ids").mapInArrow(digest, "node binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per node of the trie of ``turns`` (as from ``turn_digests``), from the root of depth 0 down.

    ``conversations`` (conv_id, each once) lists the members, which may have no turns. ``conv_id`` is a node's smallest
    member and names it together with ``depth``; ``parent_conv_id`` names its parent in the same way. ``n_convs`` counts
    members, ``n_children`` the next nodes and ``n_leaves`` the childless nodes of the subtree. ``saved_tokens`` are the
    words that storing each turn of the subtree once would save. ``ends_sha256`` digests the ids of the members that end
    there. Without conversations there is no node.
    """
    steps = materialize(prefixes(turns), "prefixes")
    members = conversations.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).filter("n_convs > 0")
    root = members.select(F.lit(ROOT).alias("node"), F.lit(None).cast("binary").alias("parent"), F.lit(0).cast("long").alias("depth"),
                          F.lit(0).cast("long").alias("words"), "conv_id", "n_convs")
    nodes = steps.groupBy("node", "parent", "depth", "words").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
    nodes = materialize(root.unionByName(nodes), "nodes")
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "node", "left").select(*nodes.columns, F.coalesce("n_children", F.lit(0)).alias("n_children"))
    nodes = materialize(nodes.withColumns({
        "n_leaves": (F.col("n_children") == 0).cast("long"), "saved_tokens": (F.col("n_convs") - 1) * F.col("words")}), "nodes")
    totals = subtree_sums(nodes, ["n_leaves", "saved_tokens"])
    ends = steps.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    ends = conversations.select("conv_id").join(ends, "conv_id", "left").select("conv_id", F.coalesce("node", F.lit(ROOT)).alias("node"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = nodes.drop("n_leaves", "saved_tokens").join(parents, "parent", "left").join(totals, "node").join(ids_digests(ends), "node", "left")
    return found.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                        F.coalesce("ends_sha256", F.lit(sha256().hexdigest())).alias("ends_sha256"))
