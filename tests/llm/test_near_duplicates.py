"""Groups of similar texts against comparing all pairs."""

import random

import pytest

from encore.llm import near_duplicates
from tests.llm.rows import TEXTS, documents


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def brute_force(texts, width, percent):
    sets = [(i, shingles(t, width)) for i, t in texts if i is not None]
    group = {i: i for i, _ in sets}
    changed = True
    while changed:
        changed = False
        for i, a in sets:
            for j, b in sets:
                if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                    group[i] = group[j] = min(group[i], group[j])
                    changed = True
    return {i: (len(a), group[i]) for i, a in sets}


def variants(seed):
    """Families of texts of all sizes in which each member changes a few words of another, so
    that similarities lie on both sides of the threshold and form chains."""
    chance = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    shared = " ".join(chance.choices(words, k=25))
    texts = []
    for family in range(14):
        text = chance.choices(words, k=chance.choice([7, 9, 14, 25, 40, 90, 300]))
        for _ in range(9):
            texts.append((1000 + len(texts) * 7 % 1009, " ".join(text) + (" " + shared) * (family % 2)))
            text = list(text)
            for _ in range(chance.choice([1, 1, len(text) // 40 + 1])):
                text[chance.randrange(len(text))] = chance.choice(words)
    return texts


@pytest.mark.parametrize("width, percent", [(4, 85), (5, 80)])
def test_groups_match_all_pairs(spark, width, percent):
    texts = TEXTS + variants(width)
    rows = near_duplicates.near_duplicate_groups(documents(spark, texts), width, percent).collect()
    assert len(rows) == len(texts)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows if r["doc_id"] is not None}
    expected = brute_force(texts, width, percent)
    assert got == expected
    assert len({c for _, c in got.values()}) < len(got) - 20


def test_dropping_similar_keeps_one_of_each_group(spark):
    texts = variants(1)
    docs = documents(spark, texts)
    kept = near_duplicates.drop_similar(docs)
    assert kept.schema == docs.schema
    groups = {c for _, c in brute_force(texts, 5, 80).values()}
    assert {r["doc_id"] for r in kept.collect()} == groups


def test_no_documents(spark):
    assert near_duplicates.near_duplicate_groups(documents(spark, [])).count() == 0
