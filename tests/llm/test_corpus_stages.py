"""Source mixing against a plain water-filling, and the pipeline's stages on odd rows, made here."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import pytest

import corpus_pipeline
from bandwatch.llm.mixing import mix_sources, repeat_documents

#: Columns whose names the stages use themselves.
ODD = "doc_id long, text string, lang string, source string, copy int, taken string, ambiguous int, size long, row int, kept string"
WORDS = {"en": "the quick brown fox jumps over lazy dogs while birds sing above green hills".split(),
         "de": "der schnelle braune fuchs springt über faule hunde während vögel singen laut".split()}


def rows(n: int, seed: int = 3) -> list[tuple]:
    rng = random.Random(seed)
    langs = [rng.choice(["en", "de"]) for _ in range(n)]
    return [(i, " ".join(rng.choice(WORDS[lang]) for _ in range(rng.randint(8, 40))), lang, rng.choice("aaaaabbc"), i, "t", 7, 1, 2, "k") for i, lang in enumerate(langs)]


def water_filled(sizes: dict[str, int], cap: float = 3.0) -> dict[str, float]:
    """Targets found by capping one round of sources after another."""
    weights = {s: i % 3 + 1 for i, s in enumerate(sorted(sizes))}
    total, free, target = float(sum(sizes.values())), set(sizes), {}
    while free:
        level = (total - sum(target.values())) / sum(weights[s] for s in free)
        full = {s for s in free if level * weights[s] > cap * sizes[s]}
        if not full:
            return target | {s: level * weights[s] for s in free}
        target |= {s: cap * sizes[s] for s in full}
        free -= full
    return target


def test_sources_meet_the_targets_of_a_plain_water_filling(spark):
    table = spark.createDataFrame(rows(300), ODD)
    source = {r[0]: r[3] for r in rows(300)}
    found = mix_sources(table).collect()
    sizes, taken, partly = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in found:
        sizes[source[r.doc_id]] += r["size"]
        taken[source[r.doc_id]] += r.taken
        partly[source[r.doc_id]] += r.taken % r["size"] > 0
    target = water_filled(sizes)
    assert {source[r.doc_id]: round(r.target, 6) for r in found} == {s: round(t, 6) for s, t in target.items()}
    assert all(abs(taken[s] - target[s]) <= 1 for s in sizes)
    assert max(partly.values()) <= 1  # only the document that would exceed the target is cut
    assert all(r.taken <= 3 * r["size"] for r in found)


def test_repeated_rows_and_clashing_columns_stay_as_they_are(spark):
    one = [r for r in rows(40) if r[3] != "c"]
    copies = repeat_documents(spark.createDataFrame(one * 3, ODD)).collect()
    by_id = defaultdict(int)
    for r in copies:
        by_id[r.doc_id] += 1
        assert (r.copy, r.taken, r.ambiguous, r["size"], r.row, r.kept) == (r.doc_id, "t", 7, 1, 2, "k")
    assert all(n <= 9 and n % 3 == 0 for n in by_id.values())


@pytest.fixture(scope="module")
def labels_dir(spark, tmp_path_factory):
    """Labels for a made-up insult."""
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(200)], "doc_id long, quality int, toxic int").write.parquet(os.path.join(folder, "labels.parquet"))
    return folder


def test_stages_keep_clean_rows_and_their_columns(spark, labels_dir):
    insult = " you dreadful wretch and worthless nuisance"
    made = [(r[0], r[1] + insult * (r[0] % 4 == 0), *r[2:]) for r in rows(240)]
    odd = [(None, made[1][1] + " and more words that no other text holds", *made[1][2:]), made[2], (900, None, *made[2][2:]), (901, "", *made[2][2:]), (902, "12 34", *made[2][2:])]
    docs = spark.createDataFrame(made + odd, ODD)
    clean = corpus_pipeline.drop_toxic(spark, docs, labels_dir)
    assert clean.columns == docs.columns
    kept = sorted((r.doc_id for r in clean.collect()), key=lambda i: -1 if i is None else i)
    assert sum(i is not None and i < 240 and i % 4 == 0 for i in kept) <= 3
    assert {None, 900, 901, 902} <= set(kept) and kept.count(2) == 2
    named = corpus_pipeline.drop_unknown_language(spark, clean, labels_dir)
    assert sorted(named.columns) == sorted(docs.columns)
    assert [i for i in kept if i not in (900, 901, 902)] == sorted((r.doc_id for r in named.collect()), key=lambda i: -1 if i is None else i)
    distinct = corpus_pipeline.drop_near_duplicates(spark, named, labels_dir)
    assert distinct.columns == named.columns and distinct.count() == named.count()


def test_stages_pass_empty_tables(spark, labels_dir):
    docs = spark.createDataFrame([], ODD)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, labels_dir)
        assert docs.count() == 0
