"""Rare spellings grouped under the frequent word that they differ from by one letter.

One error leaves the first or the last half of a word as it is. The vocabulary is dealt out by these halves, so a word and
its near words meet in one place for each half that they share. There a suffix index matches the half exactly and goes on
across the other half with one error; for first halves, words and index are read backwards.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bandwatch.llm.suffix_index import SuffixIndex
from bandwatch.llm.trees import follow_pointers
from bandwatch.session import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def letter_runs(text: Column) -> Column:
    """The runs of Latin letters in a text, with A-Z in lower case."""
    return F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit("[a-zÀ-ÿ]+"), F.lit(0))


def near_words(words: DataFrame, shard: int = 20_000) -> DataFrame:
    """(word, near, near_n): all pairs of ``words`` (word, n; each word once, of two letters at least) that differ by one
    letter put in, left out or replaced, in both directions.

    Halves go to shards of about ``shard`` words by hash. A larger shard, such as that of a very common half, is cut into
    blocks; every block of words to look up meets every block of the index.
    """
    n_shards = words.count() * 4 // shard + 1
    sides = words.select(F.explode(F.array(F.lit(False), F.lit(True))).alias("turned"), "word", "n")
    sides = sides.withColumn("word", F.when(F.col("turned"), F.reverse("word")).otherwise(F.col("word")))
    length = F.char_length("word")
    halves = lambda *lengths: F.explode(F.array_distinct(F.array(*(F.right("word", F.floor(n / 2).cast("int")) for n in lengths)))).alias("half")
    asked = sides.select("turned", "word", "n", halves(length), F.lit(True).alias("asks"))
    held = sides.select("turned", "word", "n", halves(length - 1, length, length + 1), F.lit(False).alias("asks"))
    place = F.pmod(F.xxhash64("turned", "half"), F.lit(n_shards)).alias("shard")
    placed = materialize(asked.unionAll(held).select("turned", "word", "n", "asks", place).distinct(), "halves")

    blocks = lambda asks: F.greatest(F.lit(1), F.ceil(F.count_if(F.col("asks") == asks) / shard)).cast("int")
    sizes = placed.groupBy("shard").agg(blocks(True).alias("ask_blocks"), blocks(False).alias("hold_blocks"))  # n_shards rows
    own = lambda n: F.array(F.pmod(F.xxhash64(F.lit("block"), "word"), F.col(n)).cast("int"))
    every = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    rows = placed.join(F.broadcast(sizes), "shard").select(
        "*", F.explode(F.when(F.col("asks"), own("ask_blocks")).otherwise(every("ask_blocks"))).alias("ask_block")).select(
        "*", F.explode(F.when(F.col("asks"), every("hold_blocks")).otherwise(own("hold_blocks"))).alias("hold_block"))

    def search(group: pa.Table) -> pa.Table:
        found = {"word": [], "near": [], "near_n": []}
        for turned in (False, True):
            part = group.filter(pc.equal(group["turned"], turned))
            asked, held = (part.filter(side) for side in (part["asks"], pc.invert(part["asks"])))
            asked, held, n = asked["word"].to_pylist(), held["word"].to_pylist(), held["n"].to_numpy()
            forward = slice(None, None, -1 if turned else 1)
            for patterns, words in SuffixIndex(held).one_error(asked) if asked and held else []:
                found["word"] += [asked[i][forward] for i in patterns]
                found["near"] += [held[i][forward] for i in words]
                found["near_n"] += n[words].tolist()
        return pa.table(found, pa.schema({"word": pa.string(), "near": pa.string(), "near_n": pa.int64()}))

    pairs = rows.select("shard", "ask_block", "hold_block", "turned", "word", "n", "asks")
    return pairs.groupBy("shard", "ask_block", "hold_block").applyInArrow(search, "word string, near string, near_n long").distinct()


def spelling_variants(uses: DataFrame, least_length: int = 5, least_n: int = 3) -> DataFrame:
    """One row per word of ``uses`` (word, a row for each use) with ``least_length`` letters and ``least_n`` uses at least.

    ``n`` counts its uses and ``n_near`` the words that differ by one letter. ``form`` is the most frequent of those
    (``form_n`` uses; ties: the first in code-point order) if it has twice the word's uses at least, else null. ``root`` is
    the last word when forms are followed, the word itself without a form. Null words don't count.
    """
    counted = uses.filter(F.char_length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
    words = materialize(counted.filter(F.col("n") >= least_n), "words")
    most = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), most.alias("most"))
    is_form = -F.col("most.order") >= 2 * F.col("n")
    formed = materialize(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("most.near")).alias("form"),
        F.when(is_form, -F.col("most.order")).alias("form_n")), "forms")
    roots = follow_pointers(formed.filter("form is not null").select(F.col("word").alias("node"), F.col("form").alias("next")))
    return formed.join(roots.withColumnsRenamed({"node": "word", "next": "root"}), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
