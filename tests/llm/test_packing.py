"""Sequences are filled without gaps, loss or waste."""

import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from encore.llm import bpe, packing
from tests.llm.rows import TEXTS, documents


def test_plan_uses_every_document_once_and_wastes_little():
    random = np.random.default_rng(3)
    for n in (0, 1, 50, 5000):
        lengths = np.clip(random.lognormal(4, 1, n).astype(int), 1, 256)
        plan = packing.plan_packing(dict(Counter(lengths.tolist())), 256)
        assert all(sum(held) <= 256 for held, _ in plan)
        used = Counter()
        for held, times in plan:
            for length in held:
                used[length] += times
        assert used == Counter(lengths.tolist())
        least = max(-(-lengths.sum() // 256), (lengths > 128).sum())
        assert sum(times for _, times in plan) <= least * 1.02 + 2


def test_pieces_fill_sequences(spark):
    texts = [*TEXTS, *((100 + i, "lorem ipsum " * (i % 40)) for i in range(300))]
    library = Tokenizer.from_file(bpe.tokenizer_path(bpe.BYTE_BPE))
    expected = Counter()
    for i, text in texts:
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        first = len(ids) if len(ids) <= 64 else len(ids) % 64
        bounds = [0, *range(first or 64, len(ids), 64), len(ids)]
        for piece, (a, b) in enumerate(zip(bounds, bounds[1:])):
            expected[i, piece, a, b - a, zlib.crc32(ids[a:b].tobytes())] += 1
    rows = packing.pack_documents(documents(spark, texts), capacity=64).collect()
    assert Counter(tuple(r)[:5] for r in rows) == expected

    sequences = defaultdict(list)
    for row in rows:
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for held in sequences.values():
        ends = np.cumsum([length for _, length in sorted(held)])
        assert [a for a, _ in sorted(held)] == [0, *ends[:-1]] and ends[-1] <= 64


def test_no_documents(spark):
    assert packing.pack_documents(documents(spark, [])).count() == 0


def test_a_million_blanks_in_a_row():
    path = bpe.tokenizer_path(bpe.BYTE_BPE)
    text = "a b" + " " * 1_000_001 + "c <|endoftext|>\n"
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert packing.token_ids(text, packing.byte_encoding(path)).tolist() == expected
