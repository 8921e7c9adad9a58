"""Language identification by error-correcting output codes.

Every language has a codeword of +1 and -1 bits. One binary classifier per bit, a log-ratio over hashed three-byte
character runs, predicts that bit for a text. Decoding compares the predicted bits with all codewords by an
exponential loss, each bit weighted by how well it tells that language, and takes the nearest codeword. A second
codeword almost as near marks the text as ambiguous.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bandwatch.llm.batches import text_batches
from bandwatch.llm.hashing import gram_buckets
from bandwatch.llm.sampling import bounded_sample

WIDTH, BITS = 3, 16
UNKNOWN = "und"
#: Fitting holds one count table of 2**BITS cells per language on the Spark driver, so their number is bounded.
MAX_LANGUAGES = 500


@dataclass(frozen=True)
class LanguageModel:
    """``code``: languages x bits of +1/-1. ``weights``: buckets x bits. ``trust``: weight of each bit per language."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray


def codewords(n: int, seed: int = 7) -> np.ndarray:
    """``n`` codewords: every split of the languages into two sides if they are few, else the best of many random codes."""
    if n < 2:
        return np.ones((n, 0))
    if n <= 6:
        splits = np.arange(1, 2 ** (n - 1))
        return np.where((splits[None, :] >> np.arange(n)[:, None]) & 1, 1.0, -1.0)
    rng = np.random.default_rng(seed)
    bits = 8 * int(np.ceil(np.log2(n)))

    def nearest(code: np.ndarray) -> float:
        return (code @ code.T - 2 * bits * np.eye(n)).max()

    drawn = (rng.choice([-1.0, 1.0], (n, bits)) for _ in range(50))
    return min((c for c in drawn), key=nearest)


def fit_language(labelled: DataFrame, max_rows: int = 20_000, prior: float = 0.5) -> LanguageModel:
    """Learn from ``labelled`` (key, text, lang), of which at most ``max_rows`` rows are used. Null languages are ignored.

    Character runs are counted where the texts lie; only sums per language and bucket reach the Spark driver.
    """
    rows = bounded_sample(labelled.filter(F.col("lang").isNotNull()).select("key", "text", "lang"), "key", max_rows)

    def count(batches):
        seen: dict[str, np.ndarray] = {}
        for batch, texts in text_batches(batches):
            buckets, starts = gram_buckets(texts, WIDTH, BITS)
            for lang, a, b in zip(batch.column("lang").to_pylist(), starts[:-1], starts[1:], strict=True):
                own = np.bincount(buckets[a:b], minlength=(1 << BITS) + 1)[: 1 << BITS]
                # a text's share, not its length, counts: one endless text can't speak for its language
                seen[lang] = seen.get(lang, 0) + own * (min(own.sum(), 2000) / max(own.sum(), 1))
        for lang, table in seen.items():
            used = np.flatnonzero(table)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(table[used])], ["lang", "bucket", "n"])

    counts = (
        rows.select("text", "lang").mapInArrow(count, "lang string, bucket long, n double")
        .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    )
    names = np.array(counts["lang"].to_pylist(), object)
    languages = sorted(set(names))
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"{len(languages)} languages; at most {MAX_LANGUAGES} can be told apart")
    table = np.zeros((len(languages), 1 << BITS))
    if len(languages):
        table[np.searchsorted(np.array(languages, object), names), counts["bucket"].to_numpy()] = counts["n"].to_numpy()
    share = (table + prior * table.sum(0) / max(table.sum(), 1) + 1e-3) / (table.sum(1, keepdims=True) + prior + 1e-3 * (1 << BITS))
    code = codewords(len(languages))
    weights = np.zeros((1 << BITS, code.shape[1]))
    for bit in range(code.shape[1]):
        side = code[:, bit] > 0
        weights[:, bit] = np.log(share[side].mean(0)) - np.log(share[~side].mean(0))
    own = table / np.maximum(table.sum(1, keepdims=True), 1)
    margin = own @ weights
    scale = np.maximum(np.abs(margin).mean(0), 1e-9) if len(languages) else np.ones(code.shape[1])
    trust = np.maximum(margin / scale * code, 0.05)
    trust /= np.maximum(trust.sum(1, keepdims=True), 1e-9)
    weights = np.vstack([weights / scale, np.zeros(code.shape[1])]).astype(np.float32)
    return LanguageModel(languages, code, weights, trust)


def decode(model: LanguageModel, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest codeword of each row of predicted ``bits``, its share of the likelihood, and the runner-up's."""
    bits = np.clip(bits, -3, 3)
    loss = np.stack([(np.exp(-bits * word) * trust).sum(1) for word, trust in zip(model.code, model.trust, strict=True)], 1)
    chance = np.exp(-4 * (loss - loss.min(1, keepdims=True)))
    chance /= chance.sum(1, keepdims=True)
    best = chance.argmax(1)
    top = np.sort(chance, 1)
    return best, top[:, -1], top[:, -2] if top.shape[1] > 1 else np.zeros(len(top))


def identify_language(documents: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key, ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``.

    A null text, or one without a letter, is ``und`` with score 0. ``ambiguous`` marks texts whose second-nearest
    language is at least half as likely as the nearest. Ties go to the language whose name sorts first.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches):
        own: LanguageModel = shared.value
        for batch, texts in text_batches(batches):
            buckets, starts = gram_buckets(texts, WIDTH, BITS)
            sums = np.zeros((len(texts), own.code.shape[1]))
            for i, (a, b) in enumerate(zip(starts[:-1], starts[1:], strict=True)):
                held = np.bincount(buckets[a:b], minlength=1 << BITS) if b - a > 1 << BITS else None
                n = (buckets[a:b] < 1 << BITS).sum()
                total = held @ own.weights[: len(held)] if held is not None else own.weights[buckets[a:b]].sum(0)
                sums[i] = total / max(n, 1)
            letters = np.array([any(map(str.isalpha, t or "")) for t in texts], bool)
            if own.languages:
                best, score, second = decode(own, sums)
            else:
                best, score, second = np.zeros(len(texts), int), np.zeros(len(texts)), np.zeros(len(texts))
                letters[:] = False
            names = [own.languages[k] if ok else UNKNOWN for k, ok in zip(best, letters, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(names, pa.string()), pa.array(np.where(letters, score, 0.0)),
                 pa.array(letters & (second >= 0.5 * score))], ["key", "lang_pred", "score", "ambiguous"])

    kind = documents.schema[key].dataType.simpleString()
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(predict, f"key {kind}, lang_pred string, score double, ambiguous boolean").withColumnRenamed("key", key)
