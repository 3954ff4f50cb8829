"""Periodic runs against a plain search over all starts and periods."""

from __future__ import annotations

import random

import numpy as np
import pytest

from encore.llm.repeats import find_runs, lyndon_groups, periodic_runs, run_digests, text_runs
from tests.llm.rows import TEXTS, documents


def plain_runs(words, exponent, shortest):
    """Every (start, length, smallest period) that can't be extended."""
    runs, spans = [], set()
    for period in range(1, len(words) // exponent + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            length = j + period - i
            if length >= max(shortest, exponent * period) and (i, length) not in spans:
                spans.add((i, length))
                runs.append((i, length, period))
            i = j + 1
    return sorted(runs, key=lambda run: (run[0], run[2]))


def random_words(rng):
    words = [rng.choice("abc"[:rng.randint(1, 3)]) for _ in range(rng.randint(0, 40))]
    for _ in range(rng.randint(0, 3)):
        piece = words[:rng.randint(0, 6)]
        words[rng.randint(0, len(words)):0] = piece * rng.randint(1, 5)
    return words


def test_lyndon_words_are_the_longest():
    rng = random.Random(1)
    for _ in range(200):
        codes = [rng.randint(0, 2) for _ in range(rng.randint(1, 25))]
        lengths, groups = lyndon_groups(np.array(codes))
        words = []
        for i in range(len(codes)):
            ends = [j for j in range(i + 1, len(codes) + 1)
                    if all(codes[i:j] < codes[k:j] for k in range(i + 1, j))]
            words.append(tuple(codes[i:max(ends)]))
        assert [len(w) for w in words] == lengths.tolist()
        assert len(set(zip(words, groups.tolist()))) == len(set(words)) == len(set(groups.tolist()))


@pytest.mark.parametrize("exponent,shortest", [(2, 2), (3, 5), (4, 6)])
def test_runs_equal_a_plain_search(exponent, shortest):
    rng = random.Random(exponent)
    texts = [random_words(rng) for _ in range(400)]
    for words in texts:
        codes = np.array([ord(w) for w in words], np.int64)
        if len(codes):
            assert sorted(find_runs(codes, exponent, shortest)) == sorted(
                plain_runs(words, exponent, shortest))
    for words, (_, runs) in zip(texts, text_runs([" ".join(w) for w in texts], exponent, shortest)):
        assert runs == plain_runs(words, exponent, shortest)


def test_odd_documents(spark):
    rows = TEXTS + [(20, "a b a b a b a b a c"), (20, "x " * 50_000), (21, "x x x x x")]
    found = periodic_runs(documents(spark, rows)).collect()
    assert len(found) == len(rows)
    plain = sorted((str(i), str(t), plain_runs((t or "").encode().split(), 4, 6))
                   for i, t in rows if len(t or "") < 1000)
    assert sorted(str(r["doc_id"]) + str([tuple(x) for x in r["runs"]]) for r in found
                  if len(r["collapsed"]) < 1000 and not any(x["length"] > 1000 for x in r["runs"])
                  ) == sorted(i + str(runs) for i, _, runs in plain)
    by_id = {(r["doc_id"], len(r["runs"]) and r["runs"][0]["length"]): r for r in found}
    assert by_id[20, 9]["collapsed"] == "a b c"
    assert by_id[20, 50_000]["collapsed"] == "x"
    assert tuple(by_id[6, 30_000]["runs"][0]) == (0, 30_000, 1)


def test_digests(spark):
    rows = {r["doc_id"]: r for r in run_digests(
        documents(spark, [(1, "a b a b a b a b a c d d d d d d"), (2, None)])).collect()}
    assert rows[1][1:6] == (2, 0, 9, 2, 4500)
    assert rows[2][1:6] == (0, None, None, None, None)
    assert rows[2]["runs_sha256"] == rows[2]["collapsed_sha256"]
    assert run_digests(documents(spark, [])).count() == 0
