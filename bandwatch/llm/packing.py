"""Packing tokenised documents into training sequences of fixed length.

Every task keeps a fixed number of open windows. A document's full-length runs become sequences of their own, its rest
goes to the window it fits best. When none fits, the rest's head fills the fullest window and that window is emitted.
The windows left over at the end of every task are merged in a second, far smaller step.
"""

from __future__ import annotations

import os
import re
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bandwatch.llm.batches import text_batches
from bandwatch.session import materialize

SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
FIELDS = [f.split()[0] for f in SCHEMA.split(", ")]
#: Letters whose lower-casing and composition do not depend on their neighbours.
_PLAIN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)")


class WordIds(dict):
    """Token ids of words as little-endian 32-bit bytes, encoded on first use.

    For tokenizers that drop white space and encode each word by itself. Words of plain letters take the model's fast
    path; all others go through the whole tokenizer.
    """

    def __init__(self, path: str, limit: int = 600_000) -> None:
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        super().__init__({"": b""})
        self.tokenizer, self.limit = Tokenizer.from_file(path), limit
        self.model, self.as_bytes = self.tokenizer.model, ByteLevel(add_prefix_space=False, use_regex=False)

    def __missing__(self, word: str) -> bytes:
        plain = _PLAIN.fullmatch(word)
        if plain and plain[2]:
            ids = self[plain[1]] + self.encoded(plain[2])
        elif plain:
            lower = word.lower()
            if lower != word:
                ids = self[lower]
            else:
                symbols = word if word.isascii() else self.as_bytes.pre_tokenize_str(word)[0][0]
                ids = np.array([t.id for t in self.model.tokenize(symbols)], "<u4").tobytes()
        else:
            ids = self.encoded(word)
        self[word] = ids
        return ids

    def encoded(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def document(self, text: str | None) -> bytes:
        """All of a text's ids."""
        if len(self) > self.limit:
            self.clear()
            self[""] = b""
        return b"".join(map(self.__getitem__, (text or "").replace("\n", " ").split(" ")))


_LOADED: dict[str, WordIds] = {}


def word_ids(path: str) -> WordIds:
    """One tokenizer and word cache per Python worker, kept between its tasks."""
    if path not in _LOADED:
        _LOADED[path] = WordIds(path)
    return _LOADED[path]


class Packer:
    """Places pieces into a bounded number of open windows and emits full ones.

    ``smallest_cut`` is the shortest head that a document's rest is cut by to fill a window; shorter gaps are padded.
    """

    def __init__(self, length: int, first_id: int, windows: int = 64, smallest_cut: int = 8) -> None:
        self.length, self.next_id, self.windows, self.smallest_cut = length, first_id, windows, smallest_cut
        self.open: list[list] = []  # used tokens, pieces
        self.done: list[tuple] = []

    def emit(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc, start, length, crc, total in pieces:
            self.done.append((doc, start, length, crc, total, self.next_id, offset))
            offset += length
        self.next_id += 1

    def add(self, doc: int, ids: bytes) -> None:
        total = len(ids) // 4
        piece = lambda a, b: (doc, a, b - a, crc32(ids[4 * a : 4 * b]), total)
        start = 0
        while total - start >= self.length:
            self.emit([piece(start, start + self.length)])
            start += self.length
        while start < total:
            rest = total - start
            fits = [w for w in self.open if w[0] + rest <= self.length]
            if fits:
                window = max(fits, key=lambda w: w[0])
            elif len(self.open) < self.windows:
                self.open.append(window := [0, []])
            else:
                window = max(self.open, key=lambda w: w[0])
            taken = min(rest, self.length - window[0])
            if taken == rest or taken >= self.smallest_cut:
                window[1].append(piece(start, start + taken))
                window[0] += taken
                start += taken
            if window[0] == self.length or taken < rest:
                self.open.remove(window)
                self.emit(window[1])


def pack_documents(documents: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 1, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece of a document: where it starts in the document's ids, its length and checksum, the document's
    number of ids, and the sequence and offset it is placed at.

    ``tokenizer`` is a file of the tokenizers library that all executors can read. A document is its ids followed by
    ``end_id``; a null text is empty and still has that id. Repeated rows are packed once each. Sequences are padded to
    ``length``.
    """
    documents = documents.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches):
        ids = word_ids(tokenizer)
        packer = Packer(length, TaskContext.get().partitionId() << 32)
        rows = lambda found, left: pa.RecordBatch.from_pylist(
            [dict(zip([*FIELDS, "left"], [*r, left], strict=True)) for r in found],
            pa.schema([*((f, pa.int64()) for f in FIELDS), ("left", pa.bool_())]))
        for batch, texts in text_batches(batches):
            for doc, t in zip(batch.column("doc_id").to_pylist(), texts, strict=True):
                packer.add(doc, ids.document(t) + end)
            yield rows(packer.done, False)
            packer.done = []
        for _, pieces in packer.open:
            packer.emit(pieces)
        yield rows(packer.done, True)

    packed = materialize(documents.mapInArrow(pack, SCHEMA + ", left boolean"), "packed")
    whole = packed.filter("not left").drop("left")
    # a merge takes the leftovers of 64 tasks: at most 64 x 64 windows, whatever the input's size
    groups = packed.filter("left").withColumn("batch", F.shiftright("sequence_id", 38))
    return whole.unionByName(groups.groupBy("batch").applyInPandas(lambda g: merge_leftovers(g, length), SCHEMA))


def merge_leftovers(pieces: pd.DataFrame, length: int) -> pd.DataFrame:
    """Repacks the windows that tasks left open, largest first, each into the fullest sequence that has room for it."""
    pieces = pieces.sort_values(["sequence_id", "offset"])
    sizes = pieces.groupby("sequence_id")["length"].sum().sort_values(ascending=False, kind="stable")
    room: dict[int, int] = {}
    moved: dict[int, tuple[int, int]] = {}
    for old, size in sizes.items():
        fits = [s for s, free in room.items() if free >= size]
        into = min(fits, key=room.__getitem__) if fits else old
        free = room.get(into, length)
        moved[old] = (into, length - free)
        room[into] = free - size
        if room[into] == 0:
            del room[into]
    places = pieces["sequence_id"].map(moved)
    return pieces.assign(sequence_id=[p[0] for p in places], offset=[p[1] for p in places] + pieces["offset"])[FIELDS]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
