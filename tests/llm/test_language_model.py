"""Language model scores against plain counting."""

import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from encore.llm import language_model as lm
from encore.llm.texts import WordHasher
from tests.llm.rows import TEXTS, documents

STORY = [(100 + i, f"The {a} {b} walks to the {c}, and the {c} is {d}.") for i, (a, b, c, d) in enumerate(
    (a, b, c, d) for a in ("old", "young", "tall") for b in ("man", "woman", "dog")
    for c in ("river", "house", "Hill") for d in ("far", "near"))]


def words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower) + ["\n"]


def held_out(i):
    return i is not None and zlib.crc32(str(i).encode()) % 7 == 2


def test_coded_numbers():
    chance = np.random.default_rng(1)
    for values in ([0], [5, 5, 5], np.sort(chance.integers(0, 10**6, 3000)), np.arange(1000),
                   np.sort(chance.integers(0, 40, 5000))):
        values = np.asarray(values, np.int64)
        coded = lm.Monotone(**lm.Monotone.pack(values))
        assert coded[np.arange(len(values))].tolist() == values.tolist()


def witten_bell(texts, order):
    """Probability of a character after a context, by the formula, from plain counters."""
    follow = [defaultdict(Counter) for _ in range(order)]
    for text in texts:
        line = "\n" * (order - 1) + text + "\n"
        for i in range(order - 1, len(line)):
            for k in range(order):
                follow[k][line[i - k:i]][line[i]] += 1

    def chance(context, c):
        if len(context) == 0:
            lower = 1 / 256
        else:
            lower = chance(context[1:], c)
        seen = follow[len(context)].get(context)
        if not seen:
            return lower
        return (seen[c] + len(seen) * lower) / (sum(seen.values()) + len(seen))

    return chance


def test_trie_gives_smoothed_probabilities():
    texts, order = [t for _, t in STORY], 4
    grams, counts = np.unique(lm.grams_of(texts, order)[0], return_counts=True)
    plain = witten_bell([t.lower() for t in texts], order)
    single = np.array([plain("", chr(c)) for c in range(256)])
    for last in " eh\n":
        own = (grams >> np.uint64(8)) & np.uint64(255) == ord(last)
        trie = lm.Trie(pa.py_buffer(lm.to_bytes(lm.build_trie(grams[own], counts[own], single, order))), order)
        for context in ("th" + last, "zz" + last, "\n\n" + last, "an" + last):
            for c in "etaz \n":
                gram = np.array([int.from_bytes((context + c).encode())], np.uint64)
                # Quantised to 256 levels a length.
                assert abs(trie.log_chances(gram, single)[0] - math.log10(plain(context, c))) < 0.15


def test_scores(spark):
    texts = TEXTS + STORY
    training = Counter(w for i, t in texts if not held_out(i) for w in words(t))
    total, kinds = sum(training.values()), len(training)
    rows = lm.language_scores(documents(spark, texts)).collect()
    expected = []
    for i, text in texts:
        own = words(text)
        base = sum(math.log10((training[w] + 1) / (total + kinds + 1)) for w in own)
        expected.append((i, held_out(i), len(own), sum(training[w] > 0 for w in own), total, round(base, 6)))
    got = [(*tuple(r)[:5], round(r["base_score"], 6)) for r in rows]
    assert sorted(got, key=str) == sorted(expected, key=str)
    story = [r for r in rows if (r["doc_id"] or 0) >= 100 and r["held_out"]]
    assert story and all(r["base_score"] < r["score"] < 0 for r in story)
    assert lm.language_scores(documents(spark, [])).count() == 0


def test_chances_by_plain_counts():
    texts = [t.lower().split() + ["\n"] for _, t in STORY]
    names = sorted({w for t in texts for w in t})
    codes = {"\n": 0x5E17} | {w: 2 * i + 1 for i, w in enumerate(names) if w != "\n"}
    seen = Counter(tuple(line[i - k:i + 1]) for line in (["\n", *t] for t in texts)
                   for i in range(1, len(line)) for k in range(min(i + 1, 3)))
    follow = Counter()
    for gram, n in seen.items():
        follow[gram[:-1]] += n
    kinds = sum(len(g) == 1 for g in seen)

    def chance(context, w):
        if not context:
            return (seen[w,] + kinds * 1e-3) / (follow[()] + kinds)
        return ((seen[*context, w] + lm.PRIOR * chance(context[1:], w))
                / (follow[context] + lm.PRIOR))

    words_, sizes = np.array([codes[w] for t in texts for w in t], np.uint64), [len(t) for t in texts]
    grams, there = lm.word_grams(words_, np.array(sizes), 3)
    known, inverse, counts = np.unique(grams, return_inverse=True, return_counts=True)
    got = lm.log_chances(counts[inverse].reshape(grams.shape), there,
                         np.full(len(words_), -3.0), kinds, follow[()])
    expected = [math.log10(chance(tuple(["\n", *t][max(0, i - 1):i + 1]), w))
                for t in texts for i, w in enumerate(t)]
    assert np.allclose(got, expected)


def test_score_holds_word_order(spark):
    # Made-up words that differ only before their last seven letters.
    chain = [f"{a}{b}ingness" for a in "bdfgklmnprst" for b in "aeiou"]
    texts = [(i, " ".join(chain[i % 50:i % 50 + 10])) for i in range(400)]
    new = [i for i in range(1000, 1100) if held_out(i)][:2]
    texts += [(new[0], " ".join(chain[20:30])), (new[1], " ".join(reversed(chain[20:30])))]
    score = {r["doc_id"]: r for r in lm.language_scores(documents(spark, texts)).collect()}
    forward, backward = (score[i] for i in new)
    assert math.isclose(forward["base_score"], backward["base_score"])
    assert forward["score"] > backward["score"] + 10


def test_places_of_hashes_that_share_their_first_bits():
    rng = np.random.default_rng(5)
    grams = rng.integers(0, 1 << 56, 70_000, np.uint64)
    grams[:3_000] = np.uint64(77 << 40) + rng.integers(0, 300, 3_000, np.uint64)
    known, places = np.unique(grams, return_inverse=True)
    found, at = lm.places_of(grams.reshape(2, -1))
    assert found == len(known)
    assert np.array_equal(at, places)
    assert lm.places_of(grams[:0])[0] == 0


@pytest.mark.parametrize("order", [2, 6, 8])
def test_counts_of_any_size_are_summed_by_gram(order):
    rng = np.random.default_rng(6)
    grams = rng.integers(0, 500, 5_000, np.uint64)
    counts = rng.choice([1, 3, 65_535, 65_536, 10_000_000_000], 5_000)
    known, inverse = np.unique(grams, return_inverse=True)
    sums = np.zeros(len(known), np.int64)
    np.add.at(sums, inverse, counts)
    found, total = lm.summed(grams, counts, order)
    assert np.array_equal(found, known)
    assert np.array_equal(total, sums)


def test_words_are_split_as_they_are_hashed():
    texts = ["", " \t", "One two\x0bONE ", "\n", "É\x00é\xa0x  y", "".join(map(chr, range(300)))]
    words, bounds = lm.split_words(pa.array(texts))
    hashes, begins = WordHasher()(texts)
    assert bounds.tolist() == begins.tolist()
    assert (WordHasher()([lm.joined(words)])[0] == hashes).all()


def test_words_listed_twice_are_spelled_as_often():
    words = pa.array(["ab", "", "ab"], pa.string())
    grams, counts = lm.spelling_grams(words, np.array([2, 5, 3]), 2)
    assert dict(zip(grams.tolist(), counts.tolist())) == {
        int.from_bytes(g): n for g, n in ((b"\na", 5), (b"ab", 5), (b"b\n", 5), (b"\n\n", 5))}
