"""Byte-pair encoding and decoding with a segment tree over the ranks of adjacent pairs.

A text is cut into pre-tokens; each distinct pre-token is merged once per task and then
looked up.  To merge a pre-token, its adjacent symbol pairs are the leaves of a segment
tree that holds the least (rank, position) of each range.  The root names the leftmost pair
of lowest rank; merging it changes three leaves and their ancestors, so a pre-token of n
bytes takes O(n log n) however long it is.  Many pre-tokens are merged side by side: every
step is a few array operations over all of them.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.texts import send_few_rows, slices, text_of

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"

# Pieces kept per task.  Beyond it the cache starts afresh: a miss costs time, not truth.
CACHE_PIECES = 300_000
_NONE = np.iinfo(np.int64).max

# How a byte-level pre-tokenizer without a pattern of its own cuts a text.
BYTE_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                r"|\s+(?!\S)|\s+")
# Texts of these characters alone are in composed form, lower-case alike everywhere and have
# letters and blanks on which all Unicode versions agree; others go by the tokenizer's rules.
_COMMON = regex.compile("[\t-\r\x20-\x7e\xa0-ȳЀ-ҁ‐-‧€]*")
_BLANK_AFTER_SPACE = regex.compile(r" (?:\s|$)")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file, by default in the folder ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = iter(range(256, 512))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


class Bpe:
    """Encoder and decoder for one tokenizer file, with a bounded cache of pieces."""

    limit = CACHE_PIECES

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, vocab = spec["model"], spec["model"]["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        letters = byte_letters()
        self.inner = np.array([vocab[x] for x in letters], np.int64)
        self.final = np.array([vocab[x + suffix] for x in letters], np.int64)
        special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        self.size = max([*vocab.values(), *special.values()]) + 1
        self.tokens = np.full(self.size, "", object)
        for token, i in [*vocab.items(), *special.items()]:
            self.tokens[i] = token
        self.byte_level = bool(spec["decoder"])
        self.byte_of = {x: b for b, x in enumerate(letters)}

        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        pairs = np.array([vocab[a] * self.size + vocab[b] for a, b in merges], np.int64)
        self.ranks = np.argsort(pairs, kind="stable")
        self.pairs = pairs[self.ranks]
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)

        self.library = Tokenizer.from_file(path)
        own = spec["pre_tokenizer"].get("pretokenizers", [{}])[0]
        pattern = own["pattern"]["Regex"] if "pattern" in own else BYTE_PATTERN
        self.find = regex.compile(pattern).findall
        self.lowers = bool(spec["normalizer"])
        self.special = special
        self.split_special = regex.compile(
            "(" + "|".join(map(regex.escape, special)) + ")").split
        self.cache: dict[str | tuple[str], bytes] = {}

    def pieces(self, text: str) -> list[str | tuple[str]]:
        """Pieces that encode alone as they do within the text: mostly what lies between
        blanks.  A piece in a tuple is one pre-token or special token already."""
        if "<|" in text:
            parts = self.split_special(text)
            if len(parts) > 1:
                return [w for i, part in enumerate(parts)
                        for w in ([(part,)] if i % 2 else self._plain(part))]
        return self._plain(text)

    def _plain(self, text: str) -> list[str | tuple[str]]:
        if not _COMMON.fullmatch(text):
            if self.lowers:
                text = self.library.normalizer.normalize_str(text)
            return [(bytes(map(self.byte_of.__getitem__, piece)).decode("utf-8", "surrogateescape"),)
                    for piece, _ in self.library.pre_tokenizer.pre_tokenize_str(text)]
        if self.lowers:
            return text.lower().split()
        if _BLANK_AFTER_SPACE.search(text):
            return self.find(text)
        first, *rest = text.split(" ")
        return [first] * bool(first) + [" " + x for x in rest]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of symbols; no rank if either is missing (-1)."""
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where((self.pairs[at] == key) & (left >= 0) & (right >= 0),
                        self.ranks[at], _NONE)

    def merge(self, words: list[bytes]) -> list[bytes]:
        """Token ids of each non-empty pre-token, as little-endian unsigned 32-bit integers."""
        out = [b""] * len(words)
        by_width: dict[int, list[int]] = {}
        for i, word in enumerate(words):
            by_width.setdefault(1 << (len(word) - 1).bit_length(), []).append(i)
        for width, group in by_width.items():
            step = max(1, (1 << 17) // width)
            for k in range(0, len(group), step):
                part = group[k:k + step]
                symbols = self._merge([words[i] for i in part], width)
                ids = symbols[symbols >= 0].astype("<u4").tobytes()
                ends = np.cumsum(4 * (symbols >= 0).sum(axis=1)).tolist()
                for i, start, end in zip(part, [0, *ends], ends):
                    out[i] = ids[start:end]
        return out

    def _merge(self, words: list[bytes], width: int) -> np.ndarray:
        n, lengths = len(words), np.array([len(w) for w in words])
        rows = np.arange(n)
        raw = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8)
        # A spare column at the end stands for "no neighbour" on either side.
        symbols = np.full((n, width + 1), -1, np.int64)
        symbols[:, :width] = self.inner[raw.reshape(n, width)]
        symbols[rows, lengths - 1] = self.final[raw.reshape(n, width)[rows, lengths - 1]]
        symbols[np.arange(width + 1) >= lengths[:, None]] = -1
        after = np.tile(np.arange(1, width + 2), (n, 1))
        before = np.tile(np.arange(-1, width), (n, 1))

        tree = np.full((n, 2 * width), _NONE, np.int64)
        ranks = self._rank(symbols[:, :-1], symbols[:, 1:])
        tree[:, width:] = np.where(ranks == _NONE, _NONE, ranks * width + np.arange(width))
        level = width
        while level > 1:
            tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2],
                                                   tree[:, level + 1:2 * level:2])
            level //= 2

        live = rows[tree[:, 1] < _NONE] if width > 1 else rows[:0]
        while len(live):
            best = tree[live, 1]
            at = best % width
            gone = after[live, at]
            following = np.minimum(after[live, gone], width)
            previous = before[live, at]
            symbols[live, at] = self.merged[best // width]
            symbols[live, gone] = -1
            after[live, at] = following
            before[live, following] = at
            tree[live, width + gone] = _NONE
            for left, right in ((at, following), (previous, at)):
                rank = self._rank(np.where(left >= 0, symbols[live, left], -1),
                                  symbols[live, right])
                there = left >= 0
                tree[live[there], width + left[there]] = np.where(
                    rank == _NONE, _NONE, rank * width + left)[there]
            nodes = width + np.stack([gone, at, np.where(previous >= 0, previous, at)])
            while nodes[0, 0] > 1:
                nodes = nodes >> 1
                tree[live, nodes] = np.minimum(tree[live, 2 * nodes], tree[live, 2 * nodes + 1])
            live = live[tree[live, 1] < _NONE]
        return symbols

    def ids_of(self, pieces: set[str | tuple[str]]) -> dict[str | tuple[str], bytes]:
        """Ids of each piece, merging every distinct pre-token among them once."""
        order = list(pieces)
        cut = [[*p] if isinstance(p, tuple) else [p] if p.lstrip(" ").isalpha() else self.find(p)
               for p in order]
        words = list(set().union(*cut) - self.special.keys())
        ids = dict(zip(words, self.merge([w.encode("utf-8", "surrogateescape") for w in words])))
        ids |= {w: np.array([i], "<u4").tobytes() for w, i in self.special.items()}
        return {piece: ids[words[0]] if len(words) == 1 else b"".join(map(ids.__getitem__, words))
                for piece, words in zip(order, cut)}

    def lengths(self, pieces: set[str | tuple[str]]) -> dict[str | tuple[str], int]:
        """Number of tokens of each piece."""
        return {p: len(ids) // 4 for p, ids in self.ids_of(pieces).items()}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        cut = [self.pieces(t) for t in texts]
        seen = set().union(*cut)
        missing = seen - self.cache.keys()
        if len(self.cache) + len(missing) > self.limit:
            self.cache, missing = {}, seen
        self.cache |= self.ids_of(missing)
        return [b"".join(map(self.cache.__getitem__, pieces)) for pieces in cut]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids, special tokens shown: joined bytes for a byte-level decoder,
        else the tokens with a space between them."""
        shown = self.tokens[ids].tolist()
        if not self.byte_level:
            return " ".join(shown)
        out, special = [], self.special
        for token in shown:
            out.append(token.encode() if token in special
                       else bytes(map(self.byte_of.__getitem__, token)))
        return b"".join(out).decode("utf-8", "replace")


def encode_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 tokenizer: str = WORD_BPE, folder: str | None = None) -> DataFrame:
    """One row (id, ids array<int>, decoded string) for each row of ``docs``.

    A NULL or empty text has no ids and decodes to the empty text.  Rows with equal or NULL
    ids stay separate rows; other columns are not read.  No row leaves its partition.
    """
    send_few_rows(docs.sparkSession)
    rows = docs.select(docs[id_column].alias("id"), text_of(docs, text_column).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = Bpe(tokenizer_path(tokenizer, folder))
        for batch in batches:
            for part, texts in slices(batch):
                found = bpe.encode(texts)
                ids = np.frombuffer(b"".join(found), "<i4")
                ends = np.cumsum([0, *(len(x) // 4 for x in found)])
                decoded = [bpe.decode(ids[a:b]) for a, b in zip(ends, ends[1:])]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids),
                     pa.array(decoded, pa.string())], ["id", "ids", "decoded"])

    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(encode, f"id {kind}, ids array<int>, decoded string")
            .withColumnRenamed("id", id_column))


def encoding_digests(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Per document the number of tokens and digests of its ids and of the decoded text."""
    encoded = encode_texts(docs, folder=folder)
    return encoded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
