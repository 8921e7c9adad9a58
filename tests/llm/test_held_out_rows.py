"""Models that score every document never learn from the rows held out to measure them."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from bandwatch.llm import queries

WORDS = {"en": "the quick brown fox jumps over lazy dogs while birds sing".split(), "de": "der schnelle braune fuchs springt über faule hunde".split()}


def save(documents, labels, folder: str) -> str:
    documents.write.parquet(f"{folder}/documents.parquet")
    labels.write.parquet(f"{folder}/labels.parquet")
    return folder


def test_answers_of_held_out_rows_change_nothing(spark, scratch):
    rng, rows, marks = random.Random(4), [], []
    for i in range(200):
        lang, toxic = rng.choice(["en", "de"]), int(i % 4 == 0)
        # made-up text: "grumbleface" stands for an insult
        rows.append((i, " ".join([rng.choice(WORDS[lang]) for _ in range(20)] + ["you grumbleface"] * toxic), lang, "a"))
        marks.append((i, toxic))
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame(marks, "doc_id long, toxic int")
    crc = F.crc32(F.col("doc_id").cast("string"))
    true = save(documents, labels, f"{scratch}/true")
    false = save(documents.withColumn("lang", F.when(crc % 4 == 2, "xx").otherwise(F.col("lang"))),
                 labels.withColumn("toxic", F.when(crc % 5 == 0, 1 - F.col("toxic")).otherwise(F.col("toxic"))), f"{scratch}/false")
    for query, columns in ((queries.language, ["doc_id", "held_out", "lang_pred"]), (queries.toxicity, ["doc_id", "held_out", "predicted"])):
        told, lied = ({r.doc_id: (tuple(r[c] for c in columns), round(r.score, 9)) for r in query(spark, folder).collect()} for folder in (true, false))
        assert told == lied and len(told) == 200
        assert any(r[0][1] for r in told.values())
