"""Operators on words against plain searches: repeated passages, ranked search and periodic runs."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from pricewise.llm import lexical_search, periodic_runs, repeated_passages
from pricewise.llm.words import WordHashes

DOCS = "doc_id long, text string, kept string, row string, repeats string, item long"


def words(r: random.Random, n: int, kinds: int = 5000) -> list[str]:
    return [f"w{r.randrange(kinds)}" for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Texts that share passages, with borders of all kinds, and odd ones."""
    r = random.Random(1)
    shared = [words(r, n) for n in (34, 35, 60, 200)]
    made = []
    for i in range(60):
        w = words(r, r.randrange(80))
        for s in r.sample(shared, r.randrange(3)):
            a = r.randrange(len(s) // 3)
            w += s[a:] + words(r, r.randrange(50))
        made.append(" ".join(w))
    phrase = " ".join(words(r, 5) * 30)
    return [*made, made[3], phrase, " ".join(words(r, 40_000, 900)), "", " \t\n", None, "café one word \x1c B2b b2B", "x " * 50]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "k", "r", None, i) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, texts[5], None, None, None, None), (7, "other text", None, None, None, None)],
                                 DOCS).repartition(5)


def without_repeats(texts: list[str | None], window: int) -> list[str]:
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen = Counter(tuple(w[i:i + window]) for w in split for i in range(len(w) - window + 1))
    result = []
    for w in split:
        gone = {j for i in range(len(w) - window + 1) if seen[tuple(w[i:i + window])] > 1 for j in range(i, i + window)}
        result.append(" ".join(x for i, x in enumerate(w) if i not in gone))
    return result


@pytest.mark.parametrize(("window", "crowd"), [(35, 500), (35, 1), (8, 500), (70, 3)])
def test_repeated_passages_go_as_in_plain_search(docs, monkeypatch, window, crowd):
    monkeypatch.setattr(repeated_passages, "CROWD", crowd)
    monkeypatch.setattr(repeated_passages, "SHARD_PASSAGES", 100)
    rows = docs.collect()
    want = Counter(zip((r.doc_id for r in rows), without_repeats([r.text for r in rows], window)))
    got = repeated_passages.drop_repeated_passages(docs, window).collect()
    assert Counter((r.doc_id, r.kept) for r in got) == want
    assert all(r.n_words - r.n_removed == len(r.kept.split(" ")) - (r.kept == "") for r in got)
    assert sum(r.n_removed > 0 for r in got) > 5


def test_no_repeats_without_documents(docs):
    assert repeated_passages.drop_repeated_passages(docs.limit(0)).count() == 0
    assert repeated_passages.drop_repeated_passages(docs.filter("text is null")).select("kept", "n_removed").collect() == [("", 0)]


def plain_ranking(docs: list[tuple], items: dict, k: int) -> set[tuple]:
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})

    def terms(text):
        return [t.translate(lower) for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]

    counts = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, length = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    found = set()
    for item, text in items.items():
        scores = []
        for i, c in counts:
            m = 10 + 90 * sum(c.values()) * n_docs // length
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in set(terms(text)) if t in c)
            if score > 0 and i is not None:
                scores.append((-score, i))
        found |= {(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)}
    return found


@pytest.mark.parametrize("small", [False, True])
def test_ranking_matches_plain_scores(spark, docs, texts, monkeypatch, small):
    if small:  # many tiles of every kind, and several blocks of items
        for name, value in {"ITEMS": 3, "TERMS": 7, "DOCUMENTS": 4, "BLOCK_CHARS": 400}.items():
            monkeypatch.setattr(lexical_search, name, value)
    items = {i: " ".join((t or "").split()[:12]) for i, t in enumerate(texts[:9])} | {50: "B2B CAFÉ café", 51: "nowhere", 52: None, None: "x w1 w2"}
    table = spark.createDataFrame([*items.items(), (0, items[0])], "item_id long, text string")
    want = plain_ranking([(r.doc_id, r.text) for r in docs.collect()], items, 10)
    assert {tuple(r) for r in lexical_search.rank_documents(docs, table).collect()} == want
    assert lexical_search.rank_documents(docs.limit(0), table).count() == lexical_search.rank_documents(docs, table.limit(0)).count() == 0


def plain_runs(w: list[str]) -> list[tuple[int, int, int]]:
    runs: dict[tuple[int, int], int] = {}
    for q in range(1, len(w) // 2 + 1):
        i = 0
        while i < len(w) - q:
            j = i
            while j < len(w) - q and w[j] == w[j + q]:
                j += 1
            if j > i and j - i + q >= max(12, 2 * q):
                runs.setdefault((i, j - i + q), q)
            i = j + 1
    return sorted((s, n, q) for (s, n), q in runs.items())


def test_runs_match_plain_search():
    r, total = random.Random(2), 0
    for _ in range(25):
        made = []
        for _ in range(30):
            w = words(r, r.choice([0, 1, 11, 12, 13, 30, 80, 200]), r.choice([1, 2, 3, 5, 10]))
            for _ in range(r.randrange(4) if w else 0):
                a, p = r.randrange(len(w)), r.randint(1, 1 + len(w) // 3)
                for i in range(a + p, min(len(w), a + r.randint(2, 6) * p)):
                    w[i] = w[i - p]
            made.append(w)
        got = periodic_runs.find_runs(WordHashes().of([x.encode() for w in made for x in w]), np.array([len(w) for w in made]))
        assert got == [plain_runs(w) for w in made]
        total += sum(map(len, got))
    assert total > 300


def test_runs_of_odd_and_very_long_documents(spark, docs):
    got = periodic_runs.periodic_runs(docs).collect()
    assert Counter(r.doc_id for r in got) == Counter(r.doc_id for r in docs.collect())
    found = {r.doc_id: r for r in got}
    assert [tuple(x) for x in found[61].runs] == [(0, 150, 5)] and len(found[61].collapsed.split()) == 5
    assert found[63].runs == found[65].runs == [] and found[65].collapsed == "" and found[67].collapsed == "x"
    long = spark.createDataFrame([(1, "a " * 300_000), (2, "b c d " * 90_000 + "e")], "doc_id long, text string")
    assert {(r.doc_id, *map(tuple, r.runs)) for r in periodic_runs.periodic_runs(long).collect()} == {(1, (0, 300_000, 1)), (2, (0, 270_000, 3))}
    assert periodic_runs.periodic_runs(docs.limit(0)).count() == 0
