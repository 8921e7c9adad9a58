"""Near-duplicate documents by min-max hashing of word shingles.

Each random permutation of the shingles gives two values of a signature, its smallest and its largest image, so half
the permutations do. Runs of signature values form bands; documents that agree in a band are compared on their full
shingle sets, and those similar enough are linked. Documents with equal sets are compared once.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bandwatch.llm.batches import text_batches
from bandwatch.llm.components import connected_components
from bandwatch.llm.hashing import mix, shingle_sets
from bandwatch.session import materialize


@dataclass(frozen=True)
class NearDuplicateSettings:
    """``percent``: documents are linked from this similarity on (intersection as a percentage of the union).

    With 60 permutations in 24 bands of 5 values, a pair of 85 % misses all bands once in a million times, one of
    80 % once in ten thousand.
    """

    percent: int = 85
    shingle_words: int = 5
    permutations: int = 60
    band_values: int = 5
    #: Groups above these sizes are compared block against block, each pair of blocks in a task of its own.
    block_documents: int = 512
    block_shingles: int = 1_000_000
    #: Up to this many document ids (8 bytes each) are broadcast to pick the texts to compare.
    broadcast_ids: int = 2_000_000


def signatures(texts, settings: NearDuplicateSettings):
    """For each text: number of distinct shingles, a 64-bit digest of the set, and its band hashes (none for no words)."""
    rng = np.random.default_rng(5)
    factors = rng.integers(1, 2**63, settings.permutations, dtype=np.uint64)[:, None] * np.uint64(2) + np.uint64(1)
    width = settings.band_values
    places = np.uint64(2) * rng.integers(1, 2**62, width, dtype=np.uint64) + np.uint64(1)
    for shingles in shingle_sets(texts, settings.shingle_words):
        if not len(shingles):
            yield 0, 0, []
            continue
        low, high = np.full(len(factors), 2**64 - 1, np.uint64), np.zeros(len(factors), np.uint64)
        for start in range(0, len(shingles), 4096):  # blocks that stay in the processor's cache
            image = shingles[start : start + 4096] * factors
            np.minimum(low, image.min(1), out=low)
            np.maximum(high, image.max(1), out=high)
        values = mix(np.concatenate([low, high]))
        bands = values[: len(values) // width * width].reshape(-1, width)
        keys = mix((bands * places).sum(1, dtype=np.uint64) + np.arange(len(bands), dtype=np.uint64))
        digest = int.from_bytes(blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)
        yield len(shingles), digest, keys.view(np.int64)


def link_forest(sets: list[np.ndarray], percent: int, split: int | None = None) -> np.ndarray:
    """For each set, the first set of its connected group, two sets being linked from ``percent`` similarity on.

    With ``split``, only pairs with one set before and one from that position on are compared.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    every = np.concatenate(sets)
    owner = np.repeat(np.arange(n), sizes)
    _, shingle, times = np.unique(every, return_inverse=True, return_counts=True)
    shared = times[shingle] > 1  # shingles of one set alone meet no other
    shingle, owner = shingle[shared], owner[shared]
    shingle = np.unique(shingle, return_inverse=True)[1]
    common = np.zeros((n, n), np.float32)
    order = np.argsort(shingle, kind="stable")
    shingle, owner = shingle[order], owner[order]
    width = max(1, min(4096, 4_000_000 // n))
    for start in range(0, int(shingle[-1]) + 1 if len(shingle) else 0, width):
        a, b = np.searchsorted(shingle, [start, start + width])
        held = np.zeros((n, width), np.float32)
        held[owner[a:b], shingle[a:b] - start] = 1
        common += held @ held.T
    linked = 100 * common.astype(np.int64) >= percent * (sizes[:, None] + sizes[None, :] - common.astype(np.int64))
    if split is not None:
        linked[:split, :split] = linked[split:, split:] = False
    np.fill_diagonal(linked, True)
    first = np.arange(n)
    while True:
        smaller = np.where(linked, first[None, :], n).min(1)
        smaller = smaller[smaller]
        if (smaller == first).all():
            return first
        first = smaller


def near_duplicates(documents: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings(), key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its long key, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest key reachable over links, and the document with that key is ``kept``. A document
    with fewer words than a shingle counts as one shingle; one without words or text is linked with nothing. Every
    group that agrees in a band is compared whole, however large: no candidate is dropped.
    """
    rows = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))

    def sign(batches):
        for batch, texts in text_batches(batches):
            found = list(signatures(texts, settings))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([n for n, _, _ in found], pa.int64()), pa.array([d for _, d, _ in found], pa.int64()),
                 pa.array([b for _, _, b in found], pa.list_(pa.int64()))], ["id", "n_shingles", "digest", "bands"])

    signed = materialize(rows.mapInArrow(sign, "id long, n_shingles long, digest long, bands array<long>"), "signatures")
    filled = signed.filter("n_shingles > 0")
    # equal sets have equal bands: any one row's bands stand for all, so the smallest id's row is read again
    first = materialize(filled.groupBy("digest", "n_shingles").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "distinct_sets")
    alone = filled.join(first.select("id"), "id", "left_semi")
    members = alone.select(F.explode("bands").alias("band"), "id", "n_shingles")
    groups = members.groupBy("band").agg(
        F.count("*").alias("n"), F.sum("n_shingles").alias("size"), F.min("id").alias("least"), F.bit_xor(F.xxhash64("id")).alias("who")
    ).filter("n > 1")
    # near copies agree in many bands: a group with the same members is compared once
    groups = groups.groupBy("n", "size", "least", "who").agg(F.min("band").alias("band"))
    blocks = F.greatest(F.ceil(F.col("n") / settings.block_documents), F.ceil(F.col("size") / settings.block_shingles)).cast("int")
    groups = materialize(groups.select("band", blocks.alias("blocks")), "bands")

    block = F.pmod(F.xxhash64(F.lit("block"), "id"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    placed = members.join(groups, "band").select("band", "id", "blocks", block.alias("block")).select("*", other.alias("other"))
    placed = materialize(placed.select(
        "id", "band", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block"), "comparisons")
    compared = placed.select("id").distinct()
    if compared.count() <= settings.broadcast_ids:
        compared = F.broadcast(compared)
    texts = rows.join(compared, "id", "left_semi")

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        low, high = group["low"].iloc[0], group["high"].iloc[0]
        group = group.sort_values(["block", "id"])
        ids = group["id"].to_numpy()
        split = int((group["block"] == low).sum()) if low != high else None
        if len(ids) < 2 or split in (0, len(ids)):
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        roots = link_forest(list(shingle_sets(group["text"].tolist(), settings.shingle_words)), settings.percent, split)
        linked = roots != np.arange(len(ids))
        return pd.DataFrame({"a": ids[linked], "b": ids[roots[linked]]})

    links = placed.join(texts, "id").groupBy("band", "low", "high").applyInPandas(compare, "a long, b long")
    found = connected_components(links)
    classes = first.join(found, first["id"] == found["node"], "left")
    classes = materialize(classes.filter("copies > 1 or component is not null").select(
        "digest", "n_shingles", F.coalesce("component", "id").alias("component_id")), "classes")
    out = signed.select("id", "n_shingles", "digest").join(classes, ["digest", "n_shingles"], "left")
    component = F.coalesce("component_id", "id")
    return out.select(F.col("id").alias(key), "n_shingles", component.alias("component_id"), (F.col("id") == component).alias("kept"))
