"""Training-data operators against brute force, exact round trips and held-out accuracy, on small rows made here."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from itertools import combinations

import numpy as np
import pytest

import corpus_pipeline
from bandwatch.llm.components import connected_components
from bandwatch.llm.language import fit_language, identify_language
from bandwatch.llm.language_model import Network, build_vocabulary, fresh_network, score_documents
from bandwatch.llm.mixing import mix_sources, repeat_documents
from bandwatch.llm.near_duplicates import near_duplicates
from bandwatch.llm.neighbours import Graph, nearest_neighbours
from bandwatch.llm.packing import pack_documents
from bandwatch.llm.toxicity import fit_toxicity, maximal_segments, score_toxicity
from bandwatch.llm.url_filter import UrlRule, judge_urls
from bandwatch.llm.vector_duplicates import vector_duplicates
from bandwatch.llm.web_archive import read_archives, write_archives

DOCUMENTS = "doc_id long, text string, lang string, source string, score double, key string, id int"
WORDS = {"en": "the quick brown fox jumps over lazy dogs while birds sing above green hills".split(),
         "de": "der schnelle braune fuchs springt über faule hunde während vögel singen".split()}


def texts(n: int, seed: int = 1) -> list[tuple]:
    """Rows with made-up text, extra columns of clashing names, and one null, one empty and one very long text."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        lang = rng.choice(["en", "de"])
        rows.append((i, " ".join(rng.choice(WORDS[lang]) for _ in range(rng.randint(3, 60))), lang, rng.choice(["a", "b", "ä", None]), None, "k", 1))
    return [*rows, (n, None, None, None, 1.0, None, None), (n + 1, "", "en", "a", None, None, 3), (n + 2, "fox " * 50_000, "en", "b", None, None, 3)]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(texts(150), DOCUMENTS)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCUMENTS)


def test_maximal_segments_match_their_definition():
    rng = np.random.default_rng(0)

    def brute(scores, start=0):
        spans = [(sum(scores[a:b]), a - b, a, b) for a, b in combinations(range(len(scores) + 1), 2)]
        best = max(spans, default=(0,))
        if best[0] <= 0:
            return []
        _, _, a, b = max(s for s in spans if s[0] == best[0])
        return brute(scores[:a], start) + [(start + a, start + b, best[0])] + brute(scores[b:], start + b)

    for _ in range(200):
        scores = rng.integers(-6, 6, rng.integers(0, 14)) * 8 + rng.integers(1, 3)
        assert [s[2] for s in maximal_segments(scores)] == [s[2] for s in brute(scores.tolist())]


def test_toxicity_finds_held_out_insults(spark, documents, nothing):
    rows = [(r[0], (r[1] or "") + (" you dreadful wretch and worthless nuisance" if r[0] % 4 == 0 else ""), int(r[0] % 4 == 0)) for r in texts(400, 2)[:400]]
    known = spark.createDataFrame(rows[:300], "key long, text string, toxic int")
    model = fit_toxicity(known)
    later = spark.createDataFrame(rows[300:], "doc_id long, text string, toxic int")
    got = {r.doc_id: r for r in score_toxicity(later, model).collect()}
    assert sum((got[i].score >= 0.5) == bool(y) for i, _, y in rows[300:]) >= 95
    assert score_toxicity(documents, model).count() == documents.count()
    assert score_toxicity(nothing, fit_toxicity(known.limit(0))).count() == 0


def test_language_of_held_out_texts(spark, documents, nothing):
    model = fit_language(documents.filter("doc_id % 2 = 0").withColumn("key", documents["doc_id"]))
    got = {r.doc_id: r for r in identify_language(documents, model).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang, *_ in texts(150)[:150])
    assert got[150].lang_pred == got[151].lang_pred == "und" and got[150].score == 0
    assert identify_language(nothing, fit_language(nothing.withColumn("key", nothing["doc_id"]))).count() == 0


def test_corpus_keeps_texts_in_two_languages(spark, documents):
    mixed = [(1000 + k, " ".join(WORDS["en"] * k + WORDS["de"] * (60 - k)), None) for k in range(61)]
    docs = documents.select("doc_id", "text", "lang").unionAll(spark.createDataFrame(mixed, "doc_id long, text string, lang string"))
    got = {r.doc_id: r.ambiguous for r in corpus_pipeline.drop_unknown_language(spark, docs, "").collect()}
    assert set(got) == {*range(150), 152, *range(1000, 1061)} and any(got.values())


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(10, 60)] + [(5, 5), (3, 7), (7, 3), (None, 4)], "a long, b long")
    got = dict(connected_components(links).collect())
    assert got == {**{i: 10 for i in range(10, 61)}, 3: 3, 7: 3}


def test_near_duplicates_match_brute_force(spark, nothing):
    rng = random.Random(4)
    rows = []
    for group in range(12):
        base = [f"w{rng.randint(0, 10_000)}" for _ in range(rng.randint(3, 200))]
        for _ in range(rng.randint(1, 9)):
            words = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 4])):
                words[rng.randrange(len(words))] = f"x{rng.randint(0, 10_000)}"
            rows.append((len(rows), " ".join(words).upper() if rng.random() < 0.3 else "\t".join(words)))
    rows += [(len(rows), None), (len(rows) + 1, " \n"), (len(rows) + 2, "one two"), (len(rows) + 3, "One  two ")]

    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets, root = [shingles(t) for _, t in rows], list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            old, new = max(root[a], root[b]), min(root[a], root[b])
            root = [new if r == old else r for r in root]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: (len(sets[i]), root[i], root[i] == i) for i in range(len(rows))}
    assert near_duplicates(nothing).count() == 0


def test_corpus_drops_copies_of_82_percent(spark):
    words = [f"w{i}" for i in range(54)]
    near = [*words[:27], "other", *words[28:]]  # 45 of 55 shingles in common
    far = [*words[:15], "other", *words[16:40], "other", *words[41:]]  # 40 of 60
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate((words, near, far))], "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()} == {0, 2}


def test_mix_meets_targets_and_repeats_text(spark, documents, nothing):
    rows = mix_sources(documents).join(documents.select("doc_id", "source"), "doc_id").collect()
    sources = {}
    for r in rows:
        assert 0 <= r.taken <= 3 * r.size
        total = sources.setdefault(r.source, [0, r.target, r.source_size])
        total[0] += r.taken
    assert all(abs(taken - target) <= 5 and target <= 3 * size + 1e-6 for taken, target, size in sources.values())
    assert sum(t for _, t, _ in sources.values()) == pytest.approx(sum(r.size for r in rows))
    repeated = repeat_documents(documents)
    assert repeated.columns == documents.columns
    assert sum(len(r.text.split()) for r in repeated.collect()) == sum(r.taken for r in rows)
    assert mix_sources(nothing).count() == 0


def test_packing_covers_every_id_once(spark, documents, nothing):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    extra = spark.createDataFrame([(900, "Don't STOP: naïve Ünïcode ΣΑΣ é <|endoftext|> 42\x1cx　y\n\n!", None, None, None, None, None)], DOCUMENTS)
    rows = documents.unionAll(extra)
    pieces = pack_documents(rows, path, length=128).collect()
    tokenizer = Tokenizer.from_file(path)
    for doc in rows.collect():
        ids = np.array([*tokenizer.encode(doc.text or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for p in sorted((p for p in pieces if p.doc_id == doc.doc_id), key=lambda p: p.start):
            assert p.start == at and p.ids_crc32 == zlib.crc32(ids[at : at + p.length].tobytes()) and p.doc_tokens == len(ids)
            at += p.length
        assert at == len(ids)
    ends = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends.get(p.sequence_id, 0)
        ends[p.sequence_id] = p.offset + p.length
    assert max(ends.values()) <= 128 and sum(ends.values()) > 0.95 * 128 * len(ends)
    assert pack_documents(nothing, path).count() == 0


def test_url_rules_and_odd_urls(spark):
    urls = ["http://a.net/x", "http://net", "https://Blog.Example.NET/en/1?q=/de/", "x", None, "http://fishnet/x", "http://b.org/fr/2", "http://b.org/de/2#f", "://", "http://h?x/y"]
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id long, url string, host string")
    rules = (UrlRule("block", "net"), UrlRule("allow", "example.net", "/en/"), UrlRule("allow", "org", "/fr/"))
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert got[0] == ("a.net", "/x", "net/", "block") and got[1][:3] == ("net", "", None)
    assert got[2] == ("blog.example.net", "/en/1", "example.net/en/", "allow")
    assert got[3][:3] == got[4][:3] == got[8][:3] == ("", "", None) and got[5][2] is None
    assert got[6][2] == "org/fr/" and got[7][:3] == ("b.org", "/de/2", None) and got[9][:2] == ("h", "")
    assert all(v[3] in ("allow", "block") for v in got.values())
    assert judge_urls(pages.limit(0), rules).count() == 0


def test_archives_round_trip(spark, scratch):
    html = ["", None, "short", "ä" * 60, "ä" * 60, "\r\n\r\nWARC/1.1\r\n" * 20, "x€😀\n" * 9_000, "x€😀\n" * 9_000]
    pages = spark.createDataFrame([(i, None if i == 3 else f"http://h/{i} x", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    write_archives(pages, f"{scratch}/warc", segment_characters=1_000, chunk_characters=300, file_records=3)
    got = {r.record_id: r for r in read_archives(spark, f"{scratch}/warc").collect()}
    assert len(got) == len(html) and all(r.complete for r in got.values())
    for i, h in enumerate(html):
        row, raw = got[f"<urn:page:{i}>"], (h or "").encode()
        assert (row.payload_bytes, row.payload_digest) == (len(raw), hashlib.sha256(raw).hexdigest())
        if i in (4, 7):
            assert (row.record_type, row.refers_to, row.payload) == ("revisit", f"<urn:page:{i - 1}>", None)
        else:
            assert (row.record_type, row.refers_to, bytes(row.payload)) == ("response", None, raw)


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(6)
    base = rng.normal(size=(150, 16))
    x = [*base, *(base[:40] + rng.normal(size=(40, 16)) * 0.12), *([base[0]] * 25)]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)]
    odd = [None, [], [0.0] * 16, [None] * 16, [float("nan")] + [1.0] * 15, [float("inf")] * 16, [1.0, 2.0]]
    return spark.createDataFrame(rows + [(1000 + i, v, None) for i, v in enumerate(odd)], "vec_id long, embedding array<double>, id string"), np.array(x)


def test_vector_duplicates_match_brute_force(vectors):
    rows, x = vectors
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    root = np.arange(len(x))
    for _ in range(len(x)):
        root = np.where(linked, root[None, :], len(x)).min(1)
    got = {r.vec_id: (r.n_links, r.component_id) for r in vector_duplicates(rows, block_rows=64).collect()}
    assert all(got[i] == (linked[i].sum() - 1, root[i]) for i in range(len(x)))
    assert all(got[1000 + i] == (0, 1000 + i) for i in range(7))
    assert vector_duplicates(rows.limit(0)).count() == 0


def test_repeated_embeddings(spark):
    rows = spark.createDataFrame([(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.1]), (3, [0.0, 1.0]), (4, None), (4, None)], "vec_id long, embedding array<double>")
    got = sorted((r.vec_id, r.n_links, r.component_id, r.kept) for r in vector_duplicates(rows).collect())
    assert got == [(1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False), (3, 0, 3, True), (4, 0, 4, True), (4, 0, 4, True)]
    near = nearest_neighbours(rows, rows, k=2).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id) for r in near) == [(1, 1, 2), (1, 2, 3), (2, 1, 1), (2, 2, 3), (3, 1, 2), (3, 2, 1)]


def test_neighbours_recall(vectors):
    rows, x = vectors
    found = nearest_neighbours(rows, rows.filter("vec_id % 10 = 0"), shard_rows=100).collect()
    hits = total = 0
    for q in range(0, len(x), 10):
        far = np.sqrt(((x - x[q]) ** 2).sum(1))
        far[q] = np.inf
        best = np.lexsort([np.arange(len(x)), far])[:10]
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 11)) and all(r.score == pytest.approx(far[r.vec_id], abs=1e-12) for r in own)
        hits, total = hits + len({r.vec_id for r in own} & set(best.tolist())), total + 10
    assert hits >= 0.9 * total
    assert nearest_neighbours(rows.limit(0), rows.limit(0)).count() == 0


def test_graph_reaches_clusters_far_from_all_others():
    rng = np.random.default_rng(6)
    x = np.repeat(rng.normal(size=(60, 16)) * 1000, 40, 0) + rng.normal(size=(2400, 16))
    graph = Graph(x)
    # a few rows lead to all others, and a narrow beam stays in the right cluster
    assert len(graph.entries) < 400
    near = graph.search(x.astype(np.float32), 16)[0][:, :10]
    assert (near // 40 == np.arange(2400)[:, None] // 40).all() and (near[:, 0] == np.arange(2400)).all()


def test_language_model_prefers_word_order(spark, nothing):
    rng = random.Random(8)
    chain = [f"w{i}" for i in range(40)]
    rows = []
    for i in range(1500):
        start = rng.randrange(40)
        words = [chain[(start + k) % 40] for k in range(30)]
        if i < 50:
            rng.shuffle(words)
        rows.append((i, " ".join(words)))
    got = {r.doc_id: r for r in score_documents(spark.createDataFrame([*rows, (9000, None), (9001, " ")], "doc_id long, text string").repartition(4)).collect()}
    mean = lambda ids: np.mean([got[i].mean_log_likelihood for i in ids])
    assert mean(range(50, 1500)) > mean(range(50)) + 0.2
    assert got[9000].log_likelihood == 0 and got[9001].mean_log_likelihood is None
    assert score_documents(nothing).count() == 0


def test_context_tells_words_of_one_class_apart(spark):
    vocabulary = build_vocabulary(spark.createDataFrame([(i, 100) for i in range(1000)], "word long, n long"))
    net = Network(vocabulary, fresh_network(vocabulary))
    around, target = np.array([[10] * 4, [11] * 4]), np.array([3, 4])
    assert vocabulary.classes[3] == vocabulary.classes[4]
    every = np.arange(len(vocabulary.classes))
    for _ in range(100):
        net.train_step(around, target, 1.0)
    for context, word in zip(around, target, strict=True):
        chances = np.exp(net.log_probabilities(np.tile(context, (len(every), 1)), every))
        assert chances.sum() == pytest.approx(1, abs=1e-3) and chances.argmax() == word


def test_word_scores_do_not_depend_on_their_order(spark):
    vocabulary = build_vocabulary(spark.createDataFrame([(i, 1 + 5000 // (i + 1)) for i in range(2000)], "word long, n long"))
    rng = np.random.default_rng(4)
    around, target = rng.integers(0, 2000, (300, 4)), rng.integers(0, 2000, 300)
    net = Network(vocabulary, fresh_network(vocabulary))
    net.train_step(around, target, 1.0)
    together = net.log_probabilities(around, target)
    alone = [net.log_probabilities(around[i : i + 1], target[i : i + 1])[0] for i in range(300)]
    assert together == pytest.approx(alone, abs=1e-4) and len(set(vocabulary.depths[target])) > 3
    mixed = Network(vocabulary, fresh_network(vocabulary))
    mixed.train_step(around[::-1], target[::-1], 1.0)
    assert np.allclose(mixed.rows, net.rows, atol=1e-4)


def test_words_seen_once_are_less_likely_than_other_rare_words(spark):
    # made-up words: 8,192 seen three times, 2,000 twice and 2,000 once
    words = [f"c{i}" for i in range(8192)] * 3 + [f"t{i}" for i in range(2000)]
    rows = [(i, " ".join(words[i::400])) for i in range(400)]
    rows += [(1000 + i, " ".join(f"o{i}x{k}" for k in range(20))) for i in range(100)] + [(2000 + i, " ".join(f"t{i * 20 + k}" for k in range(20))) for i in range(100)]
    got = {r.doc_id: r.mean_log_likelihood for r in score_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert np.mean([got[2000 + i] for i in range(100)]) > np.mean([got[1000 + i] for i in range(100)]) + 0.5
