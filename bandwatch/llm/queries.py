"""The operators applied to whole tables: each job takes a session and the folder of input tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bandwatch.llm import language as lid
from bandwatch.llm import toxicity as tox
from bandwatch.llm.language_model import score_documents
from bandwatch.llm.mixing import mix_sources
from bandwatch.llm.near_duplicates import near_duplicates
from bandwatch.llm.neighbours import nearest_neighbours
from bandwatch.llm.packing import pack_documents, tokenizer_file
from bandwatch.llm.token_counts import count_tokens
from bandwatch.llm.url_filter import UrlRule, judge_urls
from bandwatch.llm.vector_duplicates import vector_duplicates as find_vector_duplicates
from bandwatch.llm.web_archive import read_archives, write_archives
from bandwatch.session import new_run_dir
from bandwatch.sources.tables import read_table


def fold(key: str, folds: int) -> Column:
    """Stable fold number of a row, from the CRC-32 of its key's text."""
    return F.crc32(F.col(key).cast("string")) % folds


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability of being toxic, learned from the labels outside fold 0 of 5."""
    documents = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").filter(fold("doc_id", 5) != 0)
    model = tox.fit_toxicity(tox.labelled_texts(documents, labels))
    return tox.score_toxicity(documents, model).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "n_passages", "passages")


def language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, learned from the named languages outside fold 2 of 4."""
    documents = read_table(spark, tables_dir, "documents")
    known = documents.filter(fold("doc_id", 4) != 2).select(F.col("doc_id").alias("key"), "text", "lang")
    model = lid.fit_language(known)
    return lid.identify_language(documents, model).select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score", "ambiguous")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near copies: 85 % of the distinct five-word shingles in common."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix takes whose sources weigh 1, 2, 3, ... and repeat three times at most."""
    return mix_sources(read_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as pieces of 2048-token training sequences."""
    return pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's size in tokens, and whether it exceeds a context of 4096."""
    counts = count_tokens(read_table(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 4096)


#: Sites and sections that the web corpus always leaves out or always takes in.
URL_RULES = (UrlRule("block", "net"), UrlRule("allow", "example.net", "/en/"), UrlRule("block", "example.com", "/de/"), UrlRule("allow", "org", "/fr/"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's address judged by the rules, and by a model that learns from the pages they decide."""
    return judge_urls(read_table(spark, tables_dir, "pages"), URL_RULES)


def vector_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's group of near copies: cosine of 0.9 or more."""
    return find_vector_duplicates(read_table(spark, tables_dir, "embeddings"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    rows = read_table(spark, tables_dir, "embeddings")
    return nearest_neighbours(rows, rows.filter("vec_id % 100 = 0"))


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document's words are, given their neighbours, under a model of all documents."""
    return score_documents(read_table(spark, tables_dir, "documents"))


def web_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to web archives and read back, with repeated payloads stored once."""
    folder = new_run_dir(spark, "archives")
    write_archives(read_table(spark, tables_dir, "pages"), folder)
    page = lambda column: F.regexp_extract(column, r"^<urn:page:(-?\d+)>$", 1).cast("long")
    return read_archives(spark, folder).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.when(F.col("refers_to").isNotNull(), page("refers_to")).alias("refers_to"), "complete")
