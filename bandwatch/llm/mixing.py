"""Mixing sources to target weights by capped water-filling, with DataFrame functions alone.

Every source gets a share of the total in proportion to its weight, but no more than ``max_epochs`` times its own size;
what a capped source leaves goes to the others by weight. Documents are then repeated whole, and a seeded part of them
once more, until each source's words meet its target. The few figures that decide this are kept per source, so what the
mix takes of a document follows from its row alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bandwatch.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
#: A source's documents are taken in the order of a seeded hash of ``LEVELS`` times ``BITS`` bits. The hash at which its
#: target is reached is found level by level, from sums over 2**BITS slices at a time.
BITS, LEVELS = 10, 3
#: Figures of up to this many sources are broadcast to the documents.
BROADCAST_SOURCES = 100_000


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycling_weight(position: Column) -> Column:
    """Weights 1, 2, 3, 1, 2, 3, ... by position from 0."""
    return (position % 3 + 1).cast("double")


def water_fill(sources: DataFrame, max_epochs: float) -> DataFrame:
    """Adds ``target`` to ``sources`` (size, weight and any other columns; one row per source).

    Sources are sorted by how soon they reach their cap as the level rises. The level that holds from the k-th source on
    is what the total leaves after the k-1 capped ones, divided by the weights that remain; the first source it does not
    cap fixes it for all.
    """
    cap = F.col("size") * F.lit(float(max_epochs))
    rising = Window.orderBy(cap / F.col("weight"), "source")
    before, everyone = rising.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    filled = sources.select(
        "*", cap.alias("cap"),
        F.coalesce(F.sum(cap).over(before), F.lit(0.0)).alias("capped"),
        F.coalesce(F.sum("weight").over(before), F.lit(0.0)).alias("passed"),
        F.sum("size").over(everyone).alias("total"), F.sum("weight").over(everyone).alias("weights"),
        F.row_number().over(rising).alias("place"),
    )
    level = (F.col("total") - F.col("capped")) / (F.col("weights") - F.col("passed"))
    filled = filled.select("*", level.alias("level"), F.when(level * F.col("weight") <= F.col("cap"), F.col("place")).alias("free"))
    share = F.min_by("level", "free").over(everyone) * F.col("weight")
    return filled.select(*sources.columns, F.least("cap", F.coalesce(share, "cap")).alias("target"))


def source_cuts(documents: DataFrame, max_epochs: float = 3.0, seed: int = 0, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """One row per source of ``documents``: ``name``, ``source_size`` (words), ``target``, whole ``epochs``, and what goes beyond
    them: documents hashed below ``cut`` once more, and the ``share`` of the words of those hashed to it."""
    sized = materialize(documents.select(
        F.col(source).alias("name"), word_count(F.col(text)).alias("size"), _place(seed, F.col(key)).alias("place")), "sizes")
    by_source = sized.groupBy("name").agg(F.sum("size").alias("size"))
    position = F.row_number().over(Window.orderBy(F.col("name").asc_nulls_last())) - 1
    targets = water_fill(by_source.select(F.col("name").alias("source"), "size", cycling_weight(position).alias("weight")), max_epochs)
    epochs = F.floor(F.when(F.col("size") > 0, F.col("target") / F.col("size")).otherwise(0.0))
    cuts = targets.select(F.col("source").alias("name"), F.col("size").alias("source_size"), "target", epochs.alias("epochs"))
    cuts = materialize(cuts.select("*", (F.col("target") - F.col("epochs") * F.col("source_size")).alias("rest"), F.lit(0).alias("cut")), "cuts")
    for level in reversed(range(LEVELS)):
        slices = sized.join(_small(cuts.select(F.col("name").alias("of"), F.col("cut").alias("inside"))), F.col("name").eqNullSafe(F.col("of")))
        slices = slices.filter(F.shiftright("place", BITS * (level + 1)) == F.col("inside"))
        slices = slices.groupBy("of", F.shiftright("place", BITS * level).alias("slice")).agg(F.sum("size").alias("part"))
        through = F.sum("part").over(Window.partitionBy("of").orderBy("slice")).alias("through")
        reached = cuts.join(slices.select("*", through), F.col("name").eqNullSafe(F.col("of")) & (F.col("through") > F.col("rest")), "left")
        first = reached.groupBy(*cuts.columns).agg(F.min(F.struct("slice", "part", "through")).alias("edge"))
        # rounding may leave a rest that no slice exceeds: then all documents are taken once more
        beyond = F.shiftleft(F.col("cut") + 1, BITS)
        left = F.coalesce(F.col("rest") - F.col("edge.through") + F.col("edge.part"), F.lit(0.0))
        share = F.coalesce(left / F.col("edge.part"), F.lit(0.0))
        cuts = materialize(first.select(
            "name", "source_size", "target", "epochs", left.alias("rest"), F.coalesce("edge.slice", beyond).alias("cut"), share.alias("share")), "cuts")
    return cuts.drop("rest")


def _place(seed: int, key: Column) -> Column:
    return F.pmod(F.xxhash64(F.lit("mix"), F.lit(seed), key), F.lit(1 << BITS * LEVELS)).cast("int")


def _small(cuts: DataFrame) -> DataFrame:
    """A table with a row per source, marked for broadcast if it is small."""
    return F.broadcast(cuts) if cuts.count() <= BROADCAST_SOURCES else cuts


def words_taken(documents: DataFrame, cuts: DataFrame, seed: int = 0, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """Each row of ``documents`` as a struct ``row``, with its ``size``, its source's ``source_size`` and ``target``, and the
    words ``taken`` of it. ``seed`` is that of ``source_cuts``."""
    rows = documents.select(F.struct(*documents.columns).alias("row"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"), _place(seed, F.col(key)).alias("place"))
    extra = F.when(F.col("place") < F.col("cut"), F.col("size")).when(F.col("place") == F.col("cut"), F.round(F.col("size") * F.col("share"))).otherwise(0)
    taken = (F.col("size") * F.col("epochs") + extra).cast("long")
    return rows.join(_small(cuts), F.col("source").eqNullSafe(F.col("name"))).select("row", "size", "source_size", "target", taken.alias("taken"))


def mix_sources(documents: DataFrame, max_epochs: float = 3.0, seed: int = 0, key: str = "doc_id",
                text: str = "text", source: str = "source") -> DataFrame:
    """One row per document: key, ``size`` (words), ``source_size``, ``target`` and ``taken``, the words the mix takes.

    Sources weigh 1, 2, 3, 1, ... in code-point order, null last. ``taken`` is the size times the source's whole epochs,
    and once more for the documents that come first by a seeded hash. The document that would exceed the target is taken
    in part, so every source meets its target. Empty documents and sources take nothing. The hash depends on the key
    alone, so reruns agree; rows with the same key are taken alike.
    """
    columns = {"key": key, "text": text, "source": source}
    slim = documents.select(*dict.fromkeys(columns.values()))
    taken = words_taken(slim, source_cuts(slim, max_epochs, seed, **columns), seed, **columns)
    return taken.select(F.col("row")[key].alias(key), "size", "source_size", "target", "taken")


def repeat_documents(documents: DataFrame, max_epochs: float = 3.0, seed: int = 0, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """``documents`` as the mix takes them: whole copies, each a row of its own.

    One document per source, where it reaches its target, ends after the words still due. Texts are never shuffled, and
    a row taken k times gives k rows, whatever its other columns hold.
    """
    columns = {"key": key, "text": text, "source": source}
    rows = words_taken(documents, source_cuts(documents, max_epochs, seed, **columns), seed, **columns).filter("taken > 0")
    copies = F.sequence(F.lit(1).cast("long"), F.ceil(F.col("taken") / F.col("size")))
    rows = rows.select("row", "size", "taken", F.explode(copies).alias("copy"))
    left = (F.col("taken") - (F.col("copy") - 1) * F.col("size")).cast("int")
    whole = F.col("row")[text]
    words = F.regexp_extract_all(whole, F.lit(rf"[\x20\x09-\x0D]*{WORD}[\x20\x09-\x0D]*"), F.lit(0))
    cut = F.when(left < F.col("size"), F.array_join(F.slice(words, 1, left), "")).otherwise(whole)
    return rows.select(*(cut.alias(c) if c == text else F.col("row")[c].alias(c) for c in documents.columns))
