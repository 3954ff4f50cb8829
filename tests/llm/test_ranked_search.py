"""Ranked search against plain scoring of every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from encore.llm import ranked_search
from tests.llm.rows import TEXTS, documents


def terms(text):
    found = re.findall(ranked_search.TERM, text or "")
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in found]


def plain_search(docs, items, k=10):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    total = sum(1 for _, c in counts if c)
    words = sum(sum(c.values()) for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    asked = {}
    for item, text in items:
        asked.setdefault(item, set()).update(terms(text))
    rows = []
    for item, wanted in asked.items():
        scored = []
        for i, c in counts:
            if i is None:
                continue
            norm = 10 + 90 * sum(c.values()) * total // max(1, words)
            score = sum(
                math.floor(1000 * math.log((2 * total + 2) / (2 * held[t] + 1)))
                * (1000000000 * c[t] // (1000 * c[t] + 8 * norm)) for t in wanted if c[t])
            if score > 0:
                scored.append((-score, i))
        rows += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:k], 1)]
    return rows


def check(spark, docs, items, partitions=3):
    queries = spark.createDataFrame(items, "item_id bigint, text string")
    found = ranked_search.search(documents(spark, docs).repartition(partitions), queries)
    key = lambda row: tuple((v is None, v) for v in row)
    assert sorted(map(tuple, found.collect()), key=key) == sorted(plain_search(docs, items), key=key)


def random_texts(rng, n):
    words = [f"w{i}" for i in range(300)]
    weights = [1 / (i + 1) for i in range(300)]
    return [" ".join(rng.choices(words, weights, k=rng.randint(0, 60))) for _ in range(n)]


def test_equals_plain_scoring(spark, monkeypatch):
    rng = random.Random(5)
    texts = random_texts(rng, 1500)
    texts += texts[:40] * 3  # equal scores
    items = list(enumerate(random_texts(rng, 30)))
    check(spark, list(enumerate(texts)), items)
    # Many small blocks of documents and several blocks of items give the same.
    monkeypatch.setattr(ranked_search, "POSTINGS", 500)
    monkeypatch.setattr(ranked_search, "QUERY_TERMS", 100)
    check(spark, list(enumerate(texts)), items)


def test_odd_rows(spark):
    items = [(1, "The FOX and the dog"), (1, "river"), (2, None), (3, ""), (None, "köln word"),
             (4, "no-such-term"), (5, "x² 123 one"), (5, "x² 123 one")]
    check(spark, TEXTS, items)
    check(spark, [], items)
    check(spark, TEXTS, [])


def test_long_texts_are_read_in_pieces(monkeypatch):
    monkeypatch.setattr(ranked_search, "_PIECE", 7)
    text = "aa bb,cc  aa longer-than-a-piece aa"
    found = ranked_search.Postings.of([text, "aa"], {b"aa": 0, b"piece": 1})
    assert found.sizes.tolist() == [9, 1]
    assert list(zip(found.terms, found.docs, found.times)) == [(0, 0, 3), (0, 1, 1), (1, 0, 1)]
