"""Documents scored by a masked language model: how likely is each word, given the words on both sides?

A small window network embeds the two words before and after a position and predicts the word between them: first its
class, a group of words of like frequency, then the word itself by yes-or-no turns down a tree over its class. Every turn
is scored by the network. Word counts and training cover every position of all documents.

Frequent words have vectors and a leaf of their own, and their number grows with the corpus. Rarer words share leaves by
hash; within its leaf a word has the share that its exact count gives it, so a word seen once is the least likely.

Training takes the documents in rounds. In each round all tasks start from the same network and train it on their own
texts, and their changes are averaged into the network that the next round starts from. A document's score is the sum of
its words' log-probabilities, its pseudo-log-likelihood.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bandwatch.llm.batches import text_batches
from bandwatch.llm.hashing import word_hashes
from bandwatch.session import materialize

#: A word seen this often has vectors of its own, and so have the ``LEAST_WORDS`` most frequent ones in any corpus.
#: ``MOST_WORDS`` bounds the network's memory, at about 200 bytes a word.
OFTEN, LEAST_WORDS, MOST_WORDS = 50, 8192, 1 << 19
CLASSES, SIZE = 64, 24
WINDOW = (-2, -1, 1, 2)
#: Positions computed at once; bounds memory whatever a text's length.
STEP = 1024
#: Rows of the network that are averaged together.
BLOCK = 512


@dataclass(frozen=True)
class Vocabulary:
    """The frequent words' hashes, sorted, with their ids. Other words share the last ``rare`` ids by hash.

    The ``depths[id]`` ``nodes`` from ``starts[id]`` on lead to an id within its class: ids from the node's own number on
    go right there, lower ones left. ``odds`` and ``class_odds`` are log-odds that hold without any context. ``log_size`` is the log of a shared
    id's count, 0 for the others. ``below`` is the count from which words have an id of their own.
    """

    hashes: np.ndarray
    ids: np.ndarray
    rare: int
    classes: np.ndarray
    starts: np.ndarray
    depths: np.ndarray
    nodes: np.ndarray
    odds: np.ndarray
    class_odds: np.ndarray
    log_size: np.ndarray
    below: int

    def encode(self, hashes: np.ndarray) -> np.ndarray:
        rare = (len(self.hashes) + (hashes & np.uint64(self.rare - 1))).astype(np.int64)
        if not len(self.hashes):
            return rare
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.ids[at], rare)


def word_counts(documents: DataFrame) -> DataFrame:
    """(word, n): how often each word, by its hash, stands in all texts."""
    def count(batches):
        for _, texts in text_batches(batches):
            words, n = np.unique(word_hashes(texts)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])

    return documents.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def own_from(counts: DataFrame) -> int:
    """The count from which words have an id of their own."""
    levels = counts.groupBy(F.least("n", F.lit(1_000_000)).alias("n")).agg(F.count("*").alias("words")).toArrow()
    n, words = levels["n"].to_numpy(), levels["words"].to_numpy()
    order = np.argsort(-n)
    n, through = n[order], np.cumsum(words[order])
    fits = lambda most: int(n[through <= most].min(initial=1_000_001))
    return max(min(OFTEN, fits(LEAST_WORDS)), fits(MOST_WORDS))


def build_vocabulary(counts: DataFrame) -> Vocabulary:
    """Words by falling frequency, cut into classes, and each class into a tree whose turns halve its share of all text."""
    below = own_from(counts)
    top = counts.filter(F.col("n") >= below).toArrow()
    words, n = top["word"].to_numpy().view(np.uint64), top["n"].to_numpy().astype(float)
    order = np.lexsort([words, -n])
    words, n = words[order], n[order]
    rare = 1 << max(8, (len(n) // 16).bit_length())
    shared = counts.filter(F.col("n") < below).groupBy(F.col("word").bitwiseAND(rare - 1).alias("at")).agg(F.sum("n").alias("n")).toArrow()
    rest = np.zeros(rare)
    rest[shared["at"].to_numpy()] = shared["n"].to_numpy()
    sizes = np.append(n, np.maximum(rest, 0.5))
    through = np.cumsum(np.sqrt(sizes))
    classes = np.minimum((through / through[-1] * CLASSES).astype(int), CLASSES - 1)
    class_odds = np.log(np.maximum(np.bincount(classes, sizes, CLASSES), 1e-3) / sizes.sum())
    by_hash = np.argsort(words)
    log_size = np.append(np.zeros(len(n)), np.log(np.maximum(rest, 1)))
    return Vocabulary(words[by_hash], by_hash, rare, classes, *class_trees(sizes, classes), class_odds, log_size, below)


def class_trees(sizes: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``starts``, ``depths``, ``nodes`` and ``odds`` of a vocabulary. A node is named by the first id on its right."""
    through = np.append(0, np.cumsum(sizes))
    low, high = np.searchsorted(classes, classes, "left"), np.searchsorted(classes, classes, "right")
    odds, found = np.zeros(len(sizes)), [(np.zeros(0, int), np.zeros(0, int))]
    while len(split := np.flatnonzero(high - low > 1)):
        a, b = low[split], high[split]
        node = np.clip(np.searchsorted(through, (through[a] + through[b]) / 2), a + 1, b - 1)
        odds[node] = np.log((through[b] - through[node]) / (through[node] - through[a]))
        right = split >= node
        low[split], high[split] = np.where(right, node, a), np.where(right, b, node)
        found.append((split, node))
    ids, nodes = (np.concatenate(x) for x in zip(*found, strict=True))
    depths = np.bincount(ids, minlength=len(sizes))
    return np.cumsum(depths) - depths, depths, nodes[np.argsort(ids, kind="stable")], odds


class Network:
    """All weights as rows of one table: a vector for every id and for a text's edge, the trees' nodes, the classes, the
    places of the window and the hidden layer's bias. The last column is the bias of nodes and classes."""

    def __init__(self, vocabulary: Vocabulary, rows: np.ndarray):
        n = len(vocabulary.classes)
        self.vocabulary, self.rows = vocabulary, rows
        self.embed, self.node, self.out, self.place, self.bias = np.split(rows, np.cumsum([n + 1, n, CLASSES, len(WINDOW)]))
        #: How many gradients each row has had, in all and in the current step.
        self.used, self.count = np.zeros(len(rows), np.float32), np.zeros(len(rows), np.float32)

    def hidden(self, vectors: np.ndarray, places: np.ndarray) -> np.ndarray:
        """The hidden layer for each row of context vectors, which stand side by side, and a last column of ones."""
        sums = vectors @ places
        sums += self.bias
        hidden = np.tanh(sums, out=sums)
        hidden[:, -1] = 1
        return hidden

    def places(self) -> np.ndarray:
        """The weights of the window's places as a matrix that context vectors, side by side, are multiplied with."""
        return (self.place[:, :, None] * np.eye(SIZE + 1, dtype=np.float32)).reshape(-1, SIZE + 1)

    def class_scores(self, hidden: np.ndarray) -> np.ndarray:
        """Scores of all classes, a row for each class; the best class of a position has 0."""
        scores = self.out @ hidden.T
        scores -= scores.max(0)
        return scores

    def levels(self, target: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each level of the trees, the nodes on the way to the ``target`` ids and whether it goes right there.

        Targets stand deepest first, so those that a level concerns come first. A node is on one level only.
        """
        starts = self.vocabulary.starts[target]
        concerned = np.cumsum(np.bincount(self.vocabulary.depths[target])[:0:-1])[::-1]
        for level, n in enumerate(concerned):
            node = self.vocabulary.nodes[starts[:n] + level]
            yield node, target[:n] >= node

    def log_probabilities(self, around: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Of each ``target`` id in its context."""
        order = np.argsort(-self.vocabulary.depths[target])
        around, target = around[order], target[order]
        hidden = self.hidden(np.take(self.embed, around, 0).reshape(len(target), -1), self.places())
        scores = self.class_scores(hidden)
        found = scores[self.vocabulary.classes[target], np.arange(len(target))] - np.log(np.exp(scores).sum(0))
        for node, right in self.levels(target):
            scores = np.einsum("ij,ij->i", hidden[: len(node)], np.take(self.node, node, 0))
            np.negative(scores, out=scores, where=right)
            found[: len(node)] -= np.maximum(scores, 0) + np.log1p(np.exp(-np.abs(scores)))
        out = np.empty_like(found)
        out[order] = found
        return out

    def train_step(self, around: np.ndarray, target: np.ndarray, rate: float) -> None:
        """One gradient step on the ``target`` ids."""
        order = np.argsort(-self.vocabulary.depths[target])
        around, target = around[order], target[order]
        vectors, places = np.take(self.embed, around, 0).reshape(len(target), -1), self.places()
        hidden = self.hidden(vectors, places)
        error = np.exp(self.class_scores(hidden))
        error /= error.sum(0)
        error[self.vocabulary.classes[target], np.arange(len(target))] -= 1
        back = error.T @ self.out
        for node, right in self.levels(target):
            weights, inputs = np.take(self.node, node, 0), hidden[: len(node)]
            wrong = (1 / (1 + np.exp(-np.einsum("ij,ij->i", inputs, weights))) - right)[:, None]
            weights *= wrong
            back[: len(node)] += weights
            self.descend(node + len(self.embed), inputs * wrong, rate)
        self.out -= rate / len(target) * (error @ hidden)
        back *= 1 - hidden**2  # 0 in the column of ones
        place = np.einsum("kjj->kj", (vectors.T @ back).reshape(len(WINDOW), SIZE + 1, SIZE + 1))
        self.descend(around.ravel(), (back @ places.T).reshape(-1, SIZE + 1), rate)
        self.place -= rate / len(target) * place
        self.bias -= rate / len(target) * back.sum(0)
        self.used[-(CLASSES + len(WINDOW) + 1) :] += len(target)

    def descend(self, ids: np.ndarray, change: np.ndarray, rate: float) -> None:
        """Take gradients off the rows ``ids``. Many gradients of one row count as little more than their mean, which
        keeps steps stable."""
        self.count[ids] = 0
        np.add.at(self.count, ids, np.float32(1))
        np.add.at(self.used, ids, np.float32(1))
        change *= (-rate / (self.count[ids] + 8))[:, None]
        add_rows(self.rows, ids, change)


def add_rows(table: np.ndarray, ids: np.ndarray, change: np.ndarray) -> None:
    """Add each row of ``change`` to the row of ``table`` that ``ids`` names, also where ids repeat."""
    width = table.shape[1]
    np.add.at(table.reshape(-1), (ids[:, None] * width + np.arange(width)).ravel(), change.ravel())


def fresh_network(vocabulary: Vocabulary, seed: int = 11) -> np.ndarray:
    """Rows of a network that gives every word its share of all text, whatever the context."""
    n = len(vocabulary.classes)
    rows = np.zeros((2 * n + 1 + CLASSES + len(WINDOW) + 1, SIZE + 1), np.float32)
    net = Network(vocabulary, rows)
    net.embed[:, :SIZE] = np.random.default_rng(seed).normal(0, 0.3, (n + 1, SIZE))
    net.place[:] = 1
    net.node[:, SIZE], net.out[:, SIZE] = vocabulary.odds, vocabulary.class_odds
    return rows


def with_edges(ids: np.ndarray, starts: np.ndarray, edge: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids of texts with ``edge`` around every text, as far as the window reaches, and the positions of all ids there."""
    reach = max(WINDOW)
    positions = np.arange(len(ids)) + reach * np.repeat(np.arange(1, len(starts)), np.diff(starts))
    spaced = np.full(len(ids) + reach * len(starts), edge)
    spaced[positions] = ids
    return spaced, positions


def train(documents: DataFrame, vocabulary: Vocabulary, rounds: int = 4, rate: float = 1.0) -> np.ndarray:
    """Rows of the network trained on every position of ``documents`` (row, text), of which each round takes its part.

    A row's changes are averaged over the tasks that trained it, by how often they did. A round has three tasks a core at
    most, so the changed networks to merge don't grow in number with the corpus.
    """
    rows, tasks = fresh_network(vocabulary), 3 * documents.sparkSession.sparkContext.defaultParallelism
    for turn in range(rounds):
        shared = documents.sparkSession.sparkContext.broadcast((vocabulary, rows))

        def learn(batches, shared=shared):
            vocab, start = shared.value
            net = Network(vocab, start.copy())
            for _, texts in text_batches(batches):
                hashes, starts = word_hashes(texts)
                ids = vocab.encode(hashes)
                # neighbouring positions have like words: steps take positions from all over the texts
                spaced, positions = with_edges(ids, starts, len(vocab.classes))
                positions = np.random.default_rng(len(ids)).permutation(positions)
                batch = min(max(len(ids) // 64, 32), 1024)  # few texts take small steps, so that they take enough
                for at in range(0, len(ids), batch):
                    masked = positions[at : at + batch]
                    net.train_step(spaced[masked[:, None] + WINDOW], spaced[masked], rate)
            changed = np.flatnonzero(net.used)
            cuts = np.flatnonzero(np.diff(changed // BLOCK)) + 1
            for own in np.split(changed, cuts) if len(changed) else []:
                change = (net.rows[own] - start[own]).astype(np.float16)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([int(own[0]) // BLOCK], pa.int32()), *(pa.array([x.tobytes()]) for x in ((own % BLOCK).astype(np.int16), net.used[own], change))],
                    ["block", "at", "used", "change"])

        def average(group: pd.DataFrame) -> pd.DataFrame:
            total, used = np.zeros((BLOCK, SIZE + 1)), np.zeros((BLOCK, 1))
            for at, n, change in zip(group["at"], group["used"], group["change"], strict=True):
                at, n = np.frombuffer(at, np.int16), np.frombuffer(n, np.float32)[:, None]
                total[at] += n * np.frombuffer(change, np.float16).reshape(-1, SIZE + 1)
                used[at] += n
            return pd.DataFrame({"block": group["block"].iloc[:1], "change": [(total / np.maximum(used, 1)).astype(np.float32).tobytes()]})

        part = documents.filter(F.col("row") % rounds == turn).select("text").coalesce(tasks)
        changes = part.mapInArrow(learn, "block int, at binary, used binary, change binary").groupBy("block").applyInPandas(average, "block int, change binary").toArrow()
        for block, change in zip(changes["block"].to_pylist(), changes["change"].to_pylist(), strict=True):
            own = rows[block * BLOCK : (block + 1) * BLOCK]
            own += np.frombuffer(change, np.float32).reshape(BLOCK, SIZE + 1)[: len(own)]
        shared.unpersist()
    return rows


def score_documents(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key, ``n_words``, ``log_likelihood`` (sum over its words) and ``mean_log_likelihood``.

    The model is trained on the same documents. A text without words, or null, has a log-likelihood of 0 and a null mean.
    Repeated rows score alike.
    """
    rows = documents.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), F.col(text).alias("text"))
    counts = materialize(word_counts(rows), "word_counts")
    vocabulary = build_vocabulary(counts)
    shared = documents.sparkSession.sparkContext.broadcast((vocabulary, train(rows, vocabulary)))

    def score(batches):
        vocab, weights = shared.value
        net = Network(vocab, weights)
        for batch, texts in text_batches(batches):
            hashes, starts = word_hashes(texts)
            ids = vocab.encode(hashes)
            found = -vocab.log_size[ids]
            spaced, positions = with_edges(ids, starts, len(vocab.classes))
            for at in range(0, len(ids), STEP):
                found[at : at + STEP] += net.log_probabilities(spaced[positions[at : at + STEP, None] + WINDOW], ids[at : at + STEP])
            sums = np.diff(np.append(0, np.cumsum(found))[starts])
            rare = np.flatnonzero(ids >= len(vocab.hashes))
            words = pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, starts), pa.int32()), pa.array(hashes[rare].view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("key"), pa.array(np.diff(starts)), pa.array(sums), words], ["row", "key", "n_words", "sum", "rare"])

    kind = documents.schema[key].dataType.simpleString()
    scored = materialize(rows.mapInArrow(score, f"row long, key {kind}, n_words long, sum double, rare array<long>"), "scored")
    # a word seen once adds log(1) to its leaf's share: only the others are looked up
    known = counts.filter((F.col("n") > 1) & (F.col("n") < vocabulary.below))
    shares = scored.select("row", F.explode("rare").alias("word")).join(known, "word").groupBy("row").agg(F.sum(F.log("n")).alias("share"))
    total = F.col("sum") + F.coalesce("share", F.lit(0.0))
    scored = scored.drop("rare").join(shares, "row", "left").select(F.col("key").alias(key), "n_words", total.alias("log_likelihood"))
    return scored.withColumn("mean_log_likelihood", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words")))
