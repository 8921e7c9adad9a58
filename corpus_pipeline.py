"""From raw documents to packed training sequences: each stage works on what the one before it kept.

Every stage takes the session, its documents and the folder of input tables. ``run`` writes each stage's rows as
Parquet under the checkpoint folder and reads them again, so a lost executor never repeats earlier stages.

Documents are judged row by row, repeated rows included, and all their columns stay. A null text counts as empty: it is
not toxic, has no language and so ends at the second stage. Empty tables pass through every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandwatch.llm.language import fit_language, identify_language
from bandwatch.llm.mixing import repeat_documents
from bandwatch.llm.near_duplicates import NearDuplicateSettings, near_duplicates
from bandwatch.llm.packing import pack_documents, tokenizer_file
from bandwatch.llm.toxicity import fit_toxicity, labelled_texts, score_toxicity
from bandwatch.session import materialize
from bandwatch.sources.tables import read_table


#: Up to this many ids (8 bytes each) of documents to drop are broadcast.
BROADCAST_IDS = 2_000_000


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, learned from ``labels``, scores below one half."""
    model = fit_toxicity(labelled_texts(docs, read_table(spark, sf_dir, "labels")))
    scored = score_toxicity(docs.select(F.struct(*docs.columns).alias("row"), "text"), model, key="row")
    return scored.filter("score < 0.5").select("row.*")


def drop_unknown_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in languages that the model knows; texts without letters go.

    ``ambiguous`` is added, or replaced: it marks texts that a second language fits almost as well, such as those written in both.
    """
    model = fit_language(docs.select(docs["doc_id"].alias("key"), "text", "lang"))
    found = identify_language(docs.select(F.struct(*docs.columns).alias("row"), "text"), model, key="row")
    return found.filter("lang_pred != 'und'").select(*(F.col("row")[c].alias(c) for c in docs.columns if c != "ambiguous"), "ambiguous")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies: 80 % of the distinct five-word shingles in common.

    Rows with the same id are one document and stay or go together; rows without an id stay.
    """
    copies = materialize(near_duplicates(docs, NearDuplicateSettings(percent=80)).filter("not kept").select("doc_id"), "copies")
    if copies.count() <= BROADCAST_IDS:
        copies = F.broadcast(copies)
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated so that each source meets its target weight."""
    return repeat_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_language),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
