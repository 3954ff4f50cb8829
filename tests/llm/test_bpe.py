"""Encoding, decoding and counting against the tokenizer library."""

import hashlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from encore.llm import bpe, token_counts
from tests.llm.rows import LONG, TEXTS, documents

ODD = ["", " ", "a", "<|endoftext|>", "x<|startoftext|>  y", "it's I'LL 'S", "a" * 3000, "ab\x1cc\x85d",
       "ΣΑΣ ΌΣΟΣ.", "İstanbul ǅ", "日本語 😀😀", "été été", "१२ ½ x²", "\n\n  x \n y  ",
       "".join(map(chr, range(32, 1500)))]


@pytest.mark.parametrize("name", [bpe.WORD_BPE, bpe.BYTE_BPE])
def test_same_ids_and_text_as_the_library(name):
    path = bpe.tokenizer_path(name)
    own, library = bpe.Bpe(path), Tokenizer.from_file(path)
    texts = ODD + [t or "" for _, t in TEXTS]
    for text, ids in zip(texts, own.encode(texts)):
        ids = np.frombuffer(ids, "<u4")
        expected = library.encode(text, add_special_tokens=False).ids
        assert ids.tolist() == expected, text[:40]
        assert own.decode(ids) == library.decode(expected, skip_special_tokens=False)


def test_cache_starts_afresh_without_changing_ids(monkeypatch):
    own = bpe.Bpe(bpe.tokenizer_path(bpe.WORD_BPE))
    expected = own.encode(["alpha beta gamma delta"])
    monkeypatch.setattr(bpe.Bpe, "limit", 2)
    assert own.encode(["epsilon"]) and own.encode(["alpha beta gamma delta"]) == expected


def test_digests_of_odd_documents(spark):
    library = Tokenizer.from_file(bpe.tokenizer_path(bpe.WORD_BPE))
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = []
    for i, text in TEXTS:
        ids = library.encode(text or "", add_special_tokens=False).ids
        expected.append((i, len(ids), digest(" ".join(map(str, ids))),
                         digest(library.decode(ids, skip_special_tokens=False))))
    got = [tuple(r) for r in bpe.encoding_digests(documents(spark)).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_token_counts_of_odd_documents(spark):
    library = Tokenizer.from_file(bpe.tokenizer_path(bpe.WORD_BPE))
    expected = []
    for i, text in TEXTS:
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        expected.append((i, len((text or "").encode()), n, n > 2048))
    got = [tuple(r) for r in token_counts.over_limit(documents(spark)).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert (6, len(LONG), True) in [(r[0], r[1], r[3]) for r in got]


def test_no_documents(spark):
    assert bpe.encoding_digests(documents(spark, [])).count() == 0
    assert token_counts.over_limit(documents(spark, [])).count() == 0
