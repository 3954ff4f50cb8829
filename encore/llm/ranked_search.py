"""Ranked lexical search: the best documents for each of many queries.

Each task files its documents, block by block, in inverted lists of the queries' terms and
answers every query from them.  A query's short lists (rare terms) are added up first, term by
term.  Their sums then act as one more list with a known greatest value, and documents are gone
through in order: a query's best scores so far tell which documents can still get among them,
and the long lists (common terms) are looked up for those only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import repeat
from math import floor, log
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.texts import send_few_rows, slices, text_of

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# The same as a table of bytes: letters in lower case, digits and all beyond ASCII stay.
_TABLE = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()

# Terms of the queries that are searched for at once, over all queries.
QUERY_TERMS = 2_000_000
# Entries of the inverted lists that a task holds at once.
POSTINGS = 2_000_000
# Lists with at most this share of a block's documents are short.
SHORT = 1 / 8
_PIECE = 4_000_000


def query_terms(queries: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """(item_id, terms): the distinct terms of each item, over all rows that share its id."""
    lowered = F.translate(text_of(queries, text_column), ascii_uppercase, ascii_lowercase)
    words = F.explode(F.regexp_extract_all(lowered, F.lit(TERM), F.lit(0)))
    return (queries.select(queries[id_column].alias("item_id"), words.alias("term"))
            .groupBy("item_id").agg(F.collect_set("term").alias("terms")))


@dataclass
class Postings:
    """How often each known term occurs in each of some documents, and their lengths."""

    sizes: np.ndarray
    terms: np.ndarray
    docs: np.ndarray
    times: np.ndarray

    @classmethod
    def of(cls, texts: list[str], known: dict[bytes, int]) -> "Postings":
        sizes, found = np.zeros(len(texts), np.int64), []
        for i, text in enumerate(texts):
            data, start = text.encode("utf-8", "surrogatepass").translate(_TABLE), 0
            while start < len(data):
                end = data.find(b" ", start + _PIECE) if len(data) - start > _PIECE else -1
                words = data[start:end if end > 0 else len(data)].split()
                numbers = np.array(list(map(known.get, words, repeat(-1))), np.int64)
                sizes[i] += len(words)
                found.append(numbers[numbers >= 0] * len(texts) + i)
                start = end if end > 0 else len(data)
        pairs, times = np.unique(np.concatenate(found or [sizes[:0]]), return_counts=True)
        return cls(sizes, pairs // max(1, len(texts)), pairs % max(1, len(texts)), times)


@dataclass
class Statistics:
    """Numbers of documents and terms of a collection, and the weight of each known term."""

    documents: int
    words: int
    weights: np.ndarray

    def points(self, postings: Postings) -> np.ndarray:
        """What each term adds to the score of each document."""
        norms = 10 + 90 * postings.sizes * self.documents // max(1, self.words)
        times = postings.times
        return self.weights[postings.terms] * (
            1_000_000_000 * times // (1000 * times + 8 * norms[postings.docs]))


@dataclass
class Best:
    """The best documents of one query so far: highest scores, then smallest ids."""

    k: int
    scores: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    ids: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))

    def least(self) -> int:
        """The score that another document needs."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.append(self.scores, scores), np.append(self.ids, ids)
        order = np.lexsort((ids, -scores))[:self.k]
        self.scores, self.ids = scores[order], ids[order]


class Block:
    """The inverted lists of some documents."""

    def __init__(self, parts: list[tuple[np.ndarray, Postings]], statistics: Statistics) -> None:
        self.ids = np.concatenate([ids for ids, _ in parts])
        shifts = np.cumsum([0, *(len(ids) for ids, _ in parts)])
        terms = np.concatenate([p.terms for _, p in parts])
        docs = np.concatenate([p.docs + shift for (_, p), shift in zip(parts, shifts)])
        points = np.concatenate([statistics.points(p) for _, p in parts])
        order = np.argsort(terms, kind="stable")
        self.docs, self.points = docs[order], points[order]
        self.terms, starts = np.unique(terms[order], return_index=True)
        self.starts = np.append(starts, len(terms))
        self.bounds = np.maximum.reduceat(self.points, starts) if len(starts) else points

    def search(self, terms: np.ndarray, best: Best) -> None:
        """Add the documents of this block that belong among the ``best`` of a query."""
        at = np.searchsorted(self.terms, terms)
        at = at[np.append(self.terms, -1)[at] == terms]
        sizes = self.starts[at + 1] - self.starts[at]
        short = sizes <= SHORT * len(self.ids)
        sums = np.zeros(len(self.ids), np.int64)
        for i in at[short]:
            part = slice(self.starts[i], self.starts[i + 1])
            sums[self.docs[part]] += self.points[part]
        long = at[~short]
        long = long[np.argsort(-self.bounds[long], kind="stable")]
        # What the long lists from each one on can add at most.
        ahead = np.append(np.cumsum(self.bounds[long][::-1])[::-1], 0)
        begin, step = 0, 256
        while begin < len(self.ids):
            end, least = min(len(self.ids), begin + step), best.least()
            window = sums[begin:end]
            able = (window > 0) & (window + ahead[0] >= least)
            lists = []
            for j, i in enumerate(long):
                part = self.docs[self.starts[i]:self.starts[i + 1]]
                low, high = np.searchsorted(part, (begin, end))
                lists.append((part[low:high] - begin, self.starts[i] + low))
                if ahead[j] >= least:  # enough without any short list
                    able[lists[j][0]] = True
            docs = np.flatnonzero(able)
            scores = window[docs]
            for j, (part, start) in enumerate(lists):
                if len(part) and len(docs):
                    place = np.minimum(np.searchsorted(part, docs), len(part) - 1)
                    scores = scores + np.where(part[place] == docs, self.points[start + place], 0)
                still = scores + ahead[j + 1] >= least
                docs, scores = docs[still], scores[still]
            docs, scores = docs[scores >= least], scores[scores >= least]
            if len(docs):
                best.add(scores, self.ids[begin + docs])
            begin, step = end, step * 2


def collection_statistics(rows: DataFrame, known: dict[bytes, int]) -> Statistics:
    """Count documents, words and the documents that hold each known term, over all rows."""
    shared = rows.sparkSession.sparkContext.broadcast(known)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(shared.value) + 2, np.int64)
        for batch in batches:
            for _, texts in slices(batch):
                postings = Postings.of(texts, shared.value)
                totals[:-2] += np.bincount(postings.terms, minlength=len(totals) - 2)
                totals[-2:] += (postings.sizes > 0).sum(), postings.sizes.sum()
        some = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(totals[some])],
                                         ["term", "n"])

    counts = np.zeros(len(known) + 2, np.int64)
    for row in (rows.select("text").mapInArrow(count, "term bigint, n bigint")
                .groupBy("term").agg(F.sum("n").alias("n")).collect()):
        counts[row["term"]] = row["n"]
    *frequencies, documents, words = counts.tolist()
    return Statistics(documents, words, np.array(
        [floor(1000 * log((2 * documents + 2) / (2 * n + 1))) for n in frequencies], np.int64))


def search(docs: DataFrame, queries: DataFrame, k: int = 10, id_column: str = "doc_id",
           text_column: str = "text", query_id_column: str = "item_id",
           query_text_column: str = "text") -> DataFrame:
    """The ``k`` highest-scoring documents for each item of ``queries``.

    Returns item_id, rank (from 1), doc_id and score, highest score first and ties by doc_id;
    documents that share no term of positive weight with an item are left out.  Terms are runs
    of ASCII letters and digits and of all characters beyond ASCII; only A-Z lose their case.
    Scores are whole numbers: the weight of each of the item's terms, once each, times a share
    that grows with the term's occurrences in the document and shrinks with its length.

    NULL and empty texts hold no terms, so such items have no rows.  Texts under one item id
    are one item.  Documents without an id count in the statistics but aren't returned; equal
    documents each have their place.  Ids of documents are whole numbers.  Other columns
    aren't read.  Items are searched for in blocks of about ``QUERY_TERMS`` terms, each with
    two passes over the documents; a text of any length is read whole.
    """
    spark = docs.sparkSession
    send_few_rows(spark)
    rows = docs.select(docs[id_column].cast("bigint").alias("id"),
                       text_of(docs, text_column).alias("text"))
    asked = query_terms(queries, query_id_column, query_text_column)
    kind = asked.schema["item_id"].dataType.simpleString()
    total = asked.agg(F.sum(F.size("terms"))).first()[0] or 0
    blocks = -(-total // QUERY_TERMS)
    found = spark.createDataFrame([], f"item_id {kind}, doc_id bigint, score bigint")
    for block in range(blocks):
        some = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow()
        if some.num_rows:
            found = found.union(_search_block(rows, some, k, kind))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))


def _search_block(rows: DataFrame, asked: pa.Table, k: int, kind: str) -> DataFrame:
    """Each task's best documents for each of some items."""
    known: dict[bytes, int] = {}
    wanted = [np.array([known.setdefault(t.encode(), len(known)) for t in terms])
              for terms in asked["terms"].to_pylist()]
    statistics = collection_statistics(rows, known)
    items = asked["item_id"].combine_chunks()
    shared = rows.sparkSession.sparkContext.broadcast((known, wanted, statistics, items))

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, wanted, statistics, items = shared.value
        best, parts, held = [Best(k) for _ in wanted], [], 0

        def search_parts() -> None:
            block = Block(parts, statistics)
            for terms, top in zip(wanted, best):
                block.search(terms, top)
            parts.clear()

        for batch in batches:
            for part, texts in slices(batch):
                parts.append((part.column(0).to_numpy(), Postings.of(texts, known)))
                held += len(parts[-1][1].terms)
                if held > POSTINGS:
                    search_parts()
                    held = 0
        if parts:
            search_parts()
        which = np.repeat(np.arange(len(best)), [len(b.ids) for b in best])
        yield pa.RecordBatch.from_arrays(
            [items.take(pa.array(which)), pa.array(np.concatenate([b.ids for b in best])),
             pa.array(np.concatenate([b.scores for b in best]))], ["item_id", "doc_id", "score"])

    return rows.where(F.col("id").isNotNull()).mapInArrow(
        answer, f"item_id {kind}, doc_id bigint, score bigint")
