"""Token counts of documents by looking up the lengths of their pieces, without a shuffle.

Most of a corpus is made of few pieces (words between blanks).  One pass tallies the pieces
of all documents, each task keeping a bounded summary of its most frequent ones; the merged
summary becomes a compact table piece -> number of tokens that every worker gets.  The second
pass adds up the lengths: first from that table, then from the worker's own cache, and only
what neither knows is encoded.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.bpe import WORD_BPE, Bpe, tokenizer_path
from encore.llm.texts import send_few_rows, slices, text_of

# Entries of the broadcast table, about 2 MB at most; each task's summary has a quarter of it.
FREQUENT = 32_768
_TALLIED = 400_000


def frequent_pieces(rows: DataFrame, tokenizer: str, folder: str | None,
                    size: int = FREQUENT) -> list[str]:
    """About the ``size`` most frequent pieces of column ``text`` over all rows.

    Every row is counted.  A task drops its rarest pieces when it holds too many and hands
    on a bounded summary, and the summaries merge pairwise in a tree, so what any process
    holds doesn't grow with the corpus.  The table only saves time: results don't depend on it.
    """
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, counts = Bpe(tokenizer_path(tokenizer, folder)), Counter()
        for batch in batches:
            for _, texts in slices(batch):
                for text in texts:
                    counts.update(bpe.pieces(text))
                if len(counts) > _TALLIED:
                    counts = Counter(dict(counts.most_common(_TALLIED // 4)))
        top = [(p, n) for p, n in counts.most_common(size // 4) if isinstance(p, str)]
        yield pa.RecordBatch.from_pydict({"top": pa.array([top], pa.map_(pa.string(), pa.int64()))})

    def merge(a: dict[str, int], b: dict[str, int]) -> dict[str, int]:
        return dict((Counter(a) + Counter(b)).most_common(2 * size))

    summaries = rows.mapInArrow(tally, "top map<string,bigint>").rdd.map(lambda row: row.top)
    merged = summaries.treeReduce(merge) if not summaries.isEmpty() else {}
    return [p for p, _ in Counter(merged).most_common(size)]


def count_tokens(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 tokenizer: str = WORD_BPE, folder: str | None = None) -> DataFrame:
    """One row (id, n_bytes, n_tokens) for each row of ``docs``.

    NULL and empty texts have 0 bytes and 0 tokens.  Rows with equal or NULL ids stay
    separate; other columns are not read.
    """
    send_few_rows(docs.sparkSession)
    rows = docs.select(docs[id_column].alias("id"), text_of(docs, text_column).alias("text"))
    known = Bpe(tokenizer_path(tokenizer, folder)).lengths(
        set(frequent_pieces(rows.select("text"), tokenizer, folder)))
    table = docs.sparkSession.sparkContext.broadcast(known)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, lengths = Bpe(tokenizer_path(tokenizer, folder)), dict(table.value)
        for batch in batches:
            for part, texts in slices(batch):
                cut = [bpe.pieces(t) for t in texts]
                seen = set().union(*cut)
                missing = seen - lengths.keys()
                if len(lengths) + len(missing) > bpe.limit:
                    lengths = dict(table.value)
                    missing = seen - lengths.keys()
                lengths |= bpe.lengths(missing)
                totals = [sum(map(lengths.__getitem__, pieces)) for pieces in cut]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([len(t.encode()) for t in texts], pa.int64()),
                     pa.array(totals, pa.int64())], ["id", "n_bytes", "n_tokens"])

    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(count, f"id {kind}, n_bytes bigint, n_tokens bigint")
            .withColumnRenamed("id", id_column))


def over_limit(docs: DataFrame, limit: int = 2048, folder: str | None = None) -> DataFrame:
    """Token counts of documents and whether each exceeds a context of ``limit`` tokens."""
    return count_tokens(docs, folder=folder).withColumn(
        "over_limit", F.col("n_tokens") > limit)
