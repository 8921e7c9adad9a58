"""Toxic passages found as maximum-scoring segments of token log-odds.

Tokens are overlapping five-byte character runs inside words, so inflected and glued forms of a toxic word are caught
beside the word itself. Each token scores its log-odds of standing in toxic against clean text under a Dirichlet prior.
A linear scan then finds every maximal passage with a positive total, and extreme-value statistics say how unlikely
such a passage is in clean text of that length. Fitting reads a bounded sample of labelled rows; scoring reads whole
texts and needs no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bandwatch.llm.batches import text_batches
from bandwatch.llm.hashing import gram_buckets
from bandwatch.llm.sampling import bounded_sample

WIDTH, BITS = 5, 20
#: Taken off every token's log-odds, so that clean text scores below zero on average and passages end.
DRIFT = 0.2
#: Evidence beyond these bounds counts as the bound.
CLIP = (-10.0, 60.0)


@dataclass(frozen=True)
class ToxicityModel:
    """``weights`` by token bucket; ``decay`` and ``search`` are the extreme-value parameters lambda and K;
    ``slope`` and ``offset`` turn a text's evidence into a probability."""

    weights: np.ndarray
    decay: float
    search: float
    slope: float
    offset: float


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments of ``scores`` as (start, end, total), found in linear time.

    A segment is maximal if no part or extension of it scores higher; the segments do not overlap.
    """
    if not len(scores) or not (scores > 0).any():
        return []
    turns = np.flatnonzero(np.diff(scores > 0)) + 1
    starts = np.concatenate([[0], turns])
    totals = np.add.reduceat(scores.astype(float), starts)
    ends = np.append(turns, len(scores))
    found: list[list] = []  # start, end, total before the segment, total at its end
    before = 0.0
    for start, end, total in zip(starts.tolist(), ends.tolist(), totals.tolist(), strict=True):
        after = before + total
        if total > 0:
            new = [start, end, before, after]
            while True:
                k = len(found) - 1
                while k >= 0 and found[k][2] >= new[2]:
                    k -= 1
                if k < 0 or found[k][3] >= new[3]:
                    found.append(new)
                    break
                new = [found[k][0], new[1], found[k][2], new[3]]
                del found[k:]
        before = after
    return [(a, b, high - low) for a, b, low, high in found]


def token_scores(weights: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    """Scores of a text's tokens. A toxic token that comes again with the same letters after it scores like clean text,
    so that a stuck key or a repeated line is no evidence, while other words of one stem are."""
    scores = weights[buckets]
    high = np.flatnonzero(scores > 0)
    if len(high):
        after = buckets[np.minimum(high + WIDTH, len(buckets) - 1)]
        first = np.zeros(len(high), bool)
        first[np.unique((buckets[high] << (BITS + 1)) | after, return_index=True)[1]] = True
        scores[high[~first]] = -DRIFT
    return scores


def _scored(batches, weights) -> Iterator[tuple[pa.RecordBatch, list[str | None], list[tuple[int, list]]]]:
    """Texts with their token counts and maximal segments."""
    for batch, texts in text_batches(batches):
        buckets, starts = gram_buckets(texts, WIDTH, BITS)
        found = []
        for a, b in zip(starts[:-1], starts[1:], strict=True):
            own = buckets[a:b]
            found.append((int((own < 1 << BITS).sum()), maximal_segments(token_scores(weights, own))))
        yield batch, texts, found


#: A passage is significant if clean text of the same length would show one as strong less than this often.
RARE = 1.0


def significant(tokens: int, segments: list, decay: float, search: float) -> list[tuple[int, int, float]]:
    """The segments that are rare in clean text of this length, each with the log of how much rarer than once it is."""
    chance = math.log(max(search * max(tokens, 1), 1e-300))
    return [(a, b, decay * total - chance) for a, b, total in segments if decay * total - chance > -math.log(RARE)]


def evidence(tokens: int, segments: list, decay: float, search: float) -> float:
    """Rareness summed over all significant passages; without any, that of the best passage."""
    found = [x for _, _, x in significant(tokens, segments, decay, search)]
    best = max((total for _, _, total in segments), default=0.0)
    return sum(found) or decay * best - math.log(max(search * max(tokens, 1), 1e-300))


def fit_toxicity(labelled: DataFrame, prior: float = 4.0, max_rows: int = 30_000) -> ToxicityModel:
    """Learn from ``labelled`` (key, text, toxic 0/1), of which at most ``max_rows`` rows are used.

    A quarter of the rows calibrates and the rest counts tokens, once per text. Rows without a label are ignored.
    Without toxic or without clean rows every text scores near that one class's share.
    """
    spark = labelled.sparkSession
    rows = labelled.filter(F.col("toxic").isNotNull()).select("key", "text", F.col("toxic").cast("int").alias("toxic"))
    rows = rows.withColumn("part", F.pmod(F.xxhash64(F.lit("calibrate"), "key"), F.lit(4)))

    def count(batches):
        seen = np.zeros((2, (1 << BITS) + 1))
        texts_seen = [0, 0]
        for batch, texts in text_batches(batches):
            buckets, starts = gram_buckets(texts, WIDTH, BITS)
            for toxic, a, b in zip(batch.column("toxic").to_pylist(), starts[:-1], starts[1:], strict=True):
                seen[int(toxic == 1)][np.unique(buckets[a:b])] += 1
                texts_seen[int(toxic == 1)] += 1
        seen[:, -1] = texts_seen
        used = np.flatnonzero(seen.any(0))
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(c[used]) for c in seen)], ["bucket", "clean", "toxic"])

    counts = (
        rows.filter("part > 0").select("text", "toxic")
        .mapInArrow(count, "bucket long, clean double, toxic double")
        .groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .toArrow()
    )
    clean, toxic = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)
    clean[counts["bucket"].to_numpy()] = counts["clean"].to_numpy()
    toxic[counts["bucket"].to_numpy()] = counts["toxic"].to_numpy()
    clean[-1] = toxic[-1] = 0
    share = toxic.sum() / max(clean.sum(), 1)
    weights = np.log((toxic + prior) / (clean * share + prior)) - DRIFT
    weights[-1] = 0
    weights = weights.astype(np.float32)

    shared = spark.sparkContext.broadcast(weights)

    def best(batches):
        for batch, _, found in _scored(batches, shared.value):
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic"), pa.array([n for n, _ in found], pa.int64()),
                 pa.array([[s for _, _, s in segments] for _, segments in found], pa.list_(pa.float64()))],
                ["toxic", "tokens", "totals"])

    held = rows.filter("part = 0").select("text", "toxic").mapInArrow(best, "toxic int, tokens long, totals array<double>").toArrow()
    shared.unpersist()
    labels = np.array([t == 1 for t in held["toxic"].to_pylist()], bool)
    tokens, totals = held["tokens"].to_pylist(), held["totals"].to_pylist()
    best_clean = np.array([max(t, default=0) for t, y in zip(totals, labels, strict=True) if not y], float)
    decay, search = extreme_value_fit(best_clean, np.array(tokens, float)[~labels])
    x = np.array([evidence(n, [(0, 0, s) for s in t], decay, search) for n, t in zip(tokens, totals, strict=True)])
    slope, offset = logistic_line(x, labels)
    return ToxicityModel(weights, decay, search, slope, offset)


def extreme_value_fit(best: np.ndarray, tokens: np.ndarray) -> tuple[float, float]:
    """Likeliest ``decay`` and ``search`` if P(best <= s) = exp(-search * tokens * exp(-decay * s)) in clean text."""
    if len(best) < 2 or best.max() <= 0:
        return 1.0, 1.0
    tokens = np.maximum(tokens, 1).astype(float)

    def fit(decay: float) -> tuple[float, float]:
        rare = tokens * np.exp(-decay * best)
        search = len(best) / rare.sum()
        return float((np.log(decay * search * tokens) - decay * best - search * rare).sum()), search

    decay = max(np.geomspace(0.05, 10, 200), key=lambda x: fit(x)[0])
    return float(decay), fit(decay)[1]


def logistic_line(x: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of P(label) = 1 / (1 + exp(-(slope * x + offset))) with the least log loss on a grid.

    Labels are smoothed, so that a clean split keeps a finite slope and a cut between the classes.
    """
    n1 = int(labels.sum())
    n0 = len(labels) - n1
    if not n1 or not n0:
        return 1.0, -5.0
    x = np.clip(x, *CLIP)
    target = np.where(labels, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    best = (np.inf, 1.0, 0.0)
    for slope in np.geomspace(0.1, 4, 16):
        for cut in np.linspace(*CLIP, 211):
            z = slope * (x - cut)
            loss = float((np.logaddexp(0, z) - target * z).mean())
            best = min(best, (loss, float(slope), float(-slope * cut)))
    return best[1], best[2]


def score_toxicity(documents: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key, ``score`` (0 to 1, higher: likelier toxic), ``n_passages`` and ``passages``.

    ``passages`` holds the text of every significant passage, in order.
    A null text counts as empty; an empty text has no passage and the lowest score. Repeated rows score alike.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        own: ToxicityModel = shared.value
        for batch, texts, found in _scored(batches, own.weights):
            scores, passages = [], []
            for t, (tokens, segments) in zip(texts, found, strict=True):
                x = float(np.clip(evidence(tokens, segments, own.decay, own.search), *CLIP))
                scores.append(1 / (1 + math.exp(-(own.slope * x + own.offset))))
                high = significant(tokens, segments, own.decay, own.search)
                raw = (" " + t).encode("utf-8", "surrogatepass") if high else b""
                passages.append([raw[a : b + WIDTH - 1].decode("utf-8", "ignore").strip() for a, b, _ in high])
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(scores, pa.float64()), pa.array([len(p) for p in passages], pa.int32()),
                 pa.array(passages, pa.list_(pa.string()))], ["key", "score", "n_passages", "passages"])

    kind = documents.schema[key].dataType.simpleString()
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(score, f"key {kind}, score double, n_passages int, passages array<string>").withColumnRenamed("key", key)


def labelled_texts(documents: DataFrame, labels: DataFrame, max_rows: int = 30_000) -> DataFrame:
    """Documents with a toxicity label as (key, text, toxic), at most ``max_rows``.

    The bounded label rows are broadcast, so the texts are read in place and never shuffled.
    """
    known = labels.filter(F.col("toxic").isNotNull()).select(F.col("doc_id").alias("key"), "toxic")
    known = bounded_sample(known, "key", max_rows)
    texts = documents.select(F.col("doc_id").alias("key"), "text")
    return texts.join(F.broadcast(known), "key")
