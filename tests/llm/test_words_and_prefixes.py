"""Spelling variants, conversation prefixes and token counts against brute force, on small rows made here."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest

from bandwatch.llm.packing import tokenizer_file
from bandwatch.llm.prefix_trie import prefix_trie, prefixes, turn_digests
from bandwatch.llm.spelling_variants import letter_runs, near_words, spelling_variants
from bandwatch.llm.suffix_index import SuffixIndex
from bandwatch.llm.token_counts import count_tokens
from bandwatch.llm.trees import subtree_sums


def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def made_up_words(n: int, seed: int, letters: str = "abéß") -> list[str]:
    rng = random.Random(seed)
    return sorted({"".join(rng.choice(letters) for _ in range(rng.randint(4, 8))) for _ in range(n)})


def test_suffix_index_finds_words_with_an_error_before_their_last_half():
    words, patterns = made_up_words(300, 1), made_up_words(200, 2, "abcé")
    got = {(patterns[p], words[w]) for found in SuffixIndex(words).one_error(patterns) for p, w in zip(*found, strict=True)}
    assert all(one_apart(a, b) for a, b in got)
    # an error in the first half leaves the last half as it is
    assert got >= {(a, b) for a in patterns for b in words if one_apart(a, b) and a[len(a) // 2 :] == b[len(b) - len(a) + len(a) // 2 :]
                   and one_apart(a[: len(a) // 2], b[: len(b) - len(a) + len(a) // 2])}


@pytest.mark.parametrize("shard", [7, 20_000])
def test_near_words_are_all_pairs_one_letter_apart(spark, shard):
    words = made_up_words(250, 3)
    table = spark.createDataFrame([(w, len(w)) for w in words], "word string, n long")
    got = [tuple(r) for r in near_words(table, shard).collect()]
    assert sorted(got) == sorted((a, b, len(b)) for a in words for b in words if one_apart(a, b))


def test_spelling_variants_follow_forms_to_the_root(spark):
    uses = {"letter": 40, "lettter": 9, "letttter": 4, "better": 40, "bettor": 41, "alone": 5, "rare!": 2, "abc": 9}
    table = spark.createDataFrame([(w,) for w, n in uses.items() for _ in range(n)] + [(None,)] * 5, "word string")
    got = {r.word: tuple(r)[1:] for r in spelling_variants(table).collect()}
    assert got["lettter"] == ("letter", "letter", 9, 2, 40)
    assert got["letttter"] == ("lettter", "letter", 4, 1, 9)
    assert got["letter"] == (None, "letter", 40, 2, None)  # as frequent as "better", so neither is the other's form
    assert got["alone"] == (None, "alone", 5, 0, None)
    assert set(got) == {w for w, n in uses.items() if n >= 3 and len(w) >= 5}
    assert spelling_variants(table.limit(0)).count() == 0


def test_letter_runs_keep_accents_and_lower_only_ascii(spark):
    rows = spark.createDataFrame([("Über-ÉTÉ x9y",), (None,), ("",)], "text string").select(letter_runs("text").alias("r")).collect()
    assert [r.r for r in rows] == [["Über", "ÉtÉ", "x", "y"], None, []]


def brute_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, children, totals = defaultdict(list), defaultdict(list), {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    for node in sorted(members, key=len, reverse=True):
        saved = (len(members[node]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        below = [totals[c] for c in children[node]]
        totals[node] = (sum(b[0] for b in below) or 1, saved + sum(b[1] for b in below))
    ends = lambda node: sha256(",".join(map(str, sorted(c for c in members[node] if len(conversations[c]) == len(node)))).encode()).hexdigest()
    return {(min(m), len(node), min(members[node[:-1]]) if node else None, len(m), len(children[node]), *totals[node], ends(node)) for node, m in members.items()}


def test_prefix_trie_matches_brute_force(spark):
    """Made-up chat turns: shared openings, a conversation that fills several partitions, nulls, and members without turns."""
    rng = random.Random(4)
    conversations = {c: [(rng.choice(["user", ""]), rng.choice(["hello there", "ok", ""])) for _ in range(rng.randint(1, 5))] for c in range(-3, 60)}
    conversations[7] = [("user", f"word {i % 3}") for i in range(700)]
    rows = [(c, i or None, r or None, t or None, "x") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, node string")
    conversations |= {1000: [], 1001: []}
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = [tuple(r) for r in prefix_trie(turn_digests(table).repartition(9), ids).collect()]
    assert len(got) == len(set(got)) and set(got) == brute_trie(conversations)
    assert prefix_trie(turn_digests(table.limit(0)), ids.limit(0)).count() == 0


def test_prefixes_number_repeated_turns(spark):
    table = spark.createDataFrame([(1, 0, "user", "again")] * 5, "conv_id long, turn int, role string, text string")
    assert sorted(r.depth for r in prefixes(turn_digests(table)).collect()) == [1, 2, 3, 4, 5]


def test_subtree_sums_of_chains_and_bushes(spark):
    rng = random.Random(5)
    parent = {0: None, **{i: i - 1 for i in range(1, 300)}, **{i: rng.randrange(i) for i in range(300, 500)}}
    depth, children, total = {}, defaultdict(int), defaultdict(int)
    for i, p in parent.items():
        depth[i] = 0 if p is None else depth[p] + 1
        children[p] += 1
    for i in sorted(parent, reverse=True):
        total[i] += i
        total[parent[i]] += total[i]
    table = spark.createDataFrame([(i, p, depth[i], children[i], i) for i, p in parent.items()], "node long, parent long, depth long, n_children long, size long")
    assert {r.node: r["size"] for r in subtree_sums(table, ["size"]).collect()} == {i: total[i] for i in parent}


ODD_TEXTS = ["", "\n", " ", "▁", "a▁ b", "<s></s><unk> x", "ﬁ  x\t\n\n y", "日本語 テキスト" * 3, "a\x00b", "x" * 5000, "é́ñ 👩‍👩‍👧 ok", "</s>\r\n   end  ", None,
             "def f(x):\n    return x==1;", "fox jumps " * 300_000, "fox jumps over"]


@pytest.mark.parametrize("broadcast", [0, 3, 1000])
def test_token_counts_equal_the_tokenizer(spark, broadcast):
    from sentencepiece import SentencePieceProcessor

    path = tokenizer_file("piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    rows = [(i // 2, t, i) for i, t in enumerate(ODD_TEXTS)]
    table = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    expected = sorted((i, len((t or "").encode()), len(model.encode(t or ""))) for i, t, _ in rows)
    assert sorted(tuple(r) for r in count_tokens(table, path, broadcast=broadcast).collect()) == expected
    assert count_tokens(table.limit(0), path).count() == 0
