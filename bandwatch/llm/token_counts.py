"""How many tokens a sentencepiece model gives for each document, without tokenising the documents.

Texts are cut where no piece of the vocabulary reaches across, so the tokens of a text are those of its cuts, the
pre-tokens. A corpus repeats few distinct pre-tokens very often. Each distinct one is tokenised once, and a document's
count is the sum of its pre-tokens' counts, times how often it holds them.

The counts of the most frequent pre-tokens are broadcast, up to a fixed number; the rest is joined by hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bandwatch.llm.batches import text_batches
from bandwatch.llm.hashing import span_hashes
from bandwatch.session import materialize

#: Texts are cut in windows of about this many bytes, which bounds the memory of a task, also for very long texts.
WINDOW = 2_000_000


class PieceCounter:
    """A sentencepiece model that counts pieces, and ``joined``: which byte may follow which across characters in a piece.

    Cutting is right for models that keep all white space and every character as it is; others are refused.
    """

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if self.model.normalize(" \n ﬁ  ") != "▁▁\n▁ﬁ▁▁" or any("\n" in p for p in pieces):
            raise ValueError(f"{path} alters texts before it cuts them into pieces")
        self.joined = np.zeros((256, 256), bool)
        for piece in pieces:
            characters = [c.encode() for c in piece.replace("▁", " ")]
            for a, b in zip(characters, characters[1:], strict=False):
                self.joined[a[-1], b[0]] = True

    def count(self, pre_tokens: list[str]) -> list[int]:
        """Pieces of each pre-token. A line break, which joins nothing, keeps the model from adding a space before it."""
        return [len(ids) - 2 for ids in self.model.encode(["\n" + t for t in pre_tokens], num_threads=1)]


@lru_cache(maxsize=1)
def piece_counter(path: str) -> PieceCounter:
    """One model per Python worker, kept between its tasks."""
    return PieceCounter(path)


def windows(texts: list[str | None], joined: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The pre-tokens of ``texts`` as (bytes, where each pre-token starts, the text each belongs to), window by window."""
    parts, owners, size = [], [], 0
    for owner, text in enumerate(texts):
        raw = np.frombuffer((" " + text.replace("▁", " ")).encode("utf-8", "replace") if text else b"", np.uint8)
        start = 0
        while start < len(raw):
            end = min(start + WINDOW, len(raw))
            while end < len(raw) and (joined[raw[end - 1], raw[end]] or raw[end] & 0xC0 == 0x80):
                end += 1
            parts.append(raw[start:end])
            owners.append(owner)
            size, start = size + end - start, end
            if size >= WINDOW:
                yield _cut(parts, owners, joined)
                parts, owners, size = [], [], 0
    if parts:
        yield _cut(parts, owners, joined)


def _cut(parts: list[np.ndarray], owners: list[int], joined: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data = np.concatenate(parts)
    begins = np.cumsum([0, *map(len, parts[:-1])])
    cut = np.ones(len(data), bool)
    cut[1:] = ~joined[data[:-1], data[1:]] & (data[1:] & 0xC0 != 0x80)
    cut[begins] = True
    starts = np.flatnonzero(cut)
    return data, starts, np.array(owners)[np.searchsorted(begins, starts, "right") - 1]


def pre_token_pieces(texts: DataFrame, model: str) -> DataFrame:
    """(token, pieces, n): every distinct pre-token of ``texts`` (text) by its hash, its number of pieces and of uses."""
    def cut(batches):
        joined = piece_counter(model).joined
        for _, part in text_batches(batches):
            for data, starts, _ in windows(part, joined):
                _, first, n = np.unique(span_hashes(data, starts), return_index=True, return_counts=True)
                offsets = np.append(starts, len(data)).astype(np.int32)
                every = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data))
                yield pa.RecordBatch.from_arrays([every.take(pa.array(first)), pa.array(n)], ["token", "n"])

    def count(batches):
        counter = piece_counter(model)
        for batch, tokens in text_batches(batches, "token"):
            raw = [t.encode() for t in tokens]
            hashes = span_hashes(np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw[:-1])]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.view(np.int64)), pa.array(counter.count(tokens), pa.int32()), batch.column("n")], ["token", "pieces", "n"])

    distinct = texts.select("text").mapInArrow(cut, "token string, n long").groupBy("token").agg(F.sum("n").alias("n"))
    return distinct.mapInArrow(count, "token long, pieces int, n long")


def count_tokens(documents: DataFrame, model: str, key: str = "doc_id", text: str = "text", broadcast: int = 1 << 18) -> DataFrame:
    """One row per document: its key, ``n_bytes`` (UTF-8) and ``n_tokens``, as the sentencepiece file ``model`` gives them.

    Begin and end tokens are not counted, and their names inside texts are ordinary text. A null or empty text has no
    tokens. Repeated rows and keys are counted row by row. At most ``broadcast`` pre-tokens are sent to all tasks.
    """
    rows = documents.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), F.col(text).alias("text"))
    pieces = materialize(pre_token_pieces(rows, model), "pre_tokens")
    level = F.floor(4 * F.log2("n")).cast("int")
    levels = sorted(pieces.groupBy(level.alias("level")).count().collect(), reverse=True)
    through = np.cumsum([n for _, n in levels])
    lowest = min((lv for (lv, _), n in zip(levels, through, strict=True) if n <= broadcast), default=1 << 10)
    common = pieces.filter(level >= lowest).select("token", "pieces").toArrow()
    hashes = common["token"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    shared = documents.sparkSession.sparkContext.broadcast(
        (np.append(hashes[order], np.uint64(2**64 - 1)), np.append(common["pieces"].to_numpy()[order], 0)))

    def add(batches):
        joined = piece_counter(model).joined
        known, counts = shared.value
        for batch, texts in text_batches(batches):
            totals = np.zeros(len(texts), np.int64)
            rare = [np.zeros((0, 3), np.int64)]  # text, pre-token, times
            for data, starts, owner in windows(texts, joined):
                tokens = span_hashes(data, starts)
                at = np.searchsorted(known[:-1], tokens)
                found = known[at] == tokens
                totals += np.bincount(owner[found], counts[at[found]], len(texts)).astype(np.int64)
                tokens, owner = tokens[~found].view(np.int64), owner[~found]
                order = np.lexsort((tokens, owner))
                tokens, owner = tokens[order], owner[order]
                first = np.flatnonzero(np.append(True, (tokens[1:] != tokens[:-1]) | (owner[1:] != owner[:-1]))[: len(tokens)])
                rare.append(np.stack([owner[first], tokens[first], np.diff(np.append(first, len(tokens)))], 1))
            left = np.concatenate(rare)
            items = pa.StructArray.from_arrays([pa.array(left[:, 1]), pa.array(left[:, 2])], ["token", "times"])
            offsets = pa.array(np.searchsorted(left[:, 0], np.arange(len(texts) + 1)), pa.int32())
            sizes = [len(t.encode("utf-8", "replace")) if t else 0 for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("key"), pa.array(sizes, pa.int64()), pa.array(totals), pa.ListArray.from_arrays(offsets, items)],
                ["row", "key", "n_bytes", "common", "rare"])

    kind = documents.schema[key].dataType.simpleString()
    summed = rows.mapInArrow(add, f"row long, key {kind}, n_bytes long, common long, rare array<struct<token:long,times:long>>")
    summed = materialize(summed, "common_tokens")
    left = summed.select("row", F.explode("rare").alias("rare")).select("row", "rare.*")
    left = left.join(pieces.filter(level < lowest).select("token", "pieces"), "token")
    left = left.groupBy("row").agg(F.sum(F.col("times") * F.col("pieces")).alias("others"))
    n_tokens = F.col("common") + F.coalesce("others", F.lit(0))
    return summed.drop("rare").join(left, "row", "left").select(F.col("key").alias(key), "n_bytes", n_tokens.alias("n_tokens"))
