"""Packing documents into training sequences of fixed length with almost no padding.

How many documents have each length says everything about a packing, so it is planned on the
histogram of lengths, whose size is the sequence length however large the corpus:

1. patterns of one to three lengths that fill a sequence exactly are enumerated;
2. non-negative least squares finds how often to repeat each pattern so that together they
   use up the histogram;
3. the repeat counts are rounded, and what is left over is packed best-fit, longest first,
   many equal documents at a time.

Every document then gets its number among those of its length, counted in bounded groups
spread over tasks, and takes the place that the plan has for that number.
"""

from __future__ import annotations

import json
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from encore.llm.bpe import BYTE_BPE, BYTE_PATTERN, byte_letters, tokenizer_path
from encore.llm.texts import send_few_rows, slices, text_of
from encore.session import scratch_folder

# Rows numbered together in one window group.
GROUP_ROWS = 4_000


def patterns(capacity: int, parts: int = 3) -> np.ndarray:
    """All multisets of up to ``parts`` (at most 3) lengths that sum to ``capacity``, one per
    row in falling order, filled up with 0."""
    a, b = np.divmod(np.arange((capacity + 1) ** 2), capacity + 1)
    c = capacity - a - b
    keep = (a >= b) & (b >= c) & (c >= 0) & ((a > 0).astype(int) + (b > 0) + (c > 0) <= parts)
    return np.stack([a[keep], b[keep], c[keep]], axis=1)


def fit_repeats(histogram: np.ndarray, shapes: np.ndarray, steps: int = 600) -> np.ndarray:
    """Repeats of each pattern, at least 0, whose lengths come closest to the histogram.

    Non-negative least squares by coordinate descent: each step changes the one pattern that
    lowers the error most, by exactly the best amount.  Few patterns end up in use, which is
    what rounding needs.  Errors count by the fourth power of the length, because a long
    document left over is hard to place and a short one fits anywhere.
    """
    capacity = len(histogram) - 1
    weight = (np.arange(capacity + 1) / capacity) ** 4
    a, b, c = shapes.T
    # Squared size of each pattern's column; a length that repeats counts by its square.
    norms = (weight[a] * (1 + 2 * (a == b) + 2 * (a == c)) + weight[b] * (1 + 2 * (b == c))
             + weight[c])
    left, repeats = histogram.astype(float), np.zeros(len(shapes))
    for _ in range(steps):
        error = weight * left
        slope = error[a] + error[b] + error[c]
        change = np.maximum(slope / norms, -repeats)
        gain = change * (2 * slope - change * norms)
        best = int(np.argmax(gain))
        if gain[best] < 0.05:
            break
        repeats[best] += change[best]
        np.subtract.at(left, shapes[best], change[best])
    return repeats


def plan_packing(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """(lengths in a sequence, number of such sequences), using up ``counts`` exactly."""
    left = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    shapes = patterns(capacity, 3 if capacity <= 2048 else 2)
    shapes = shapes[((left[shapes] > 0) | (shapes == 0)).all(axis=1)]
    plan = []
    if len(shapes):
        repeats = fit_repeats(left, shapes)
        for i in np.argsort(-repeats, kind="stable")[:int((repeats >= 0.5).sum())]:
            lengths, times = np.unique(shapes[i][shapes[i] > 0], return_counts=True)
            n = min(round(repeats[i]), int((left[lengths] // times).min()))
            if n > 0:
                left[lengths] -= n * times
                plan.append((tuple(shapes[i][shapes[i] > 0].tolist()), n))
    return plan + best_fit(left, capacity)


def best_fit(left: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Best-fit-decreasing packing of ``left[length]`` documents of each length; sequences
    that hold the same lengths are filled together."""
    open_at: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    for length in range(capacity, 0, -1):
        todo = int(left[length])
        while todo:
            room = next((r for r in range(length, capacity) if open_at.get(r)), None)
            if room is None:
                fits = capacity // length
                for each, n in ((fits, todo // fits), (todo % fits, 1)):
                    if each and n:
                        open_at[capacity - each * length].append(((length,) * each, n))
                break
            held, n = open_at[room].pop()
            taken = min(n, todo)
            if taken < n:
                open_at[room].append((held, n - taken))
            open_at[room - length].append((held + (length,), taken))
            todo -= taken
    return [entry for entries in open_at.values() for entry in entries]


def places(plan: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int]]:
    """(length, first, last, sequence, offset): the documents numbered first to last among
    those of a length go to consecutive sequences from ``sequence``, at ``offset``."""
    taken: dict[int, int] = defaultdict(int)
    out, sequence = [], 0
    for lengths, n in plan:
        offset = 0
        for length in lengths:
            first = taken[length]
            taken[length] += n
            out.append((length, first, first + n - 1, sequence, offset))
            offset += length
        sequence += n
    return out


def byte_encoding(path: str) -> tiktoken.Encoding:
    """The encoding of a byte-level BPE tokenizer file, whose merges are numbered in order."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    byte = {letter: b for b, letter in enumerate(byte_letters())}
    return tiktoken.Encoding(
        path, pat_str=BYTE_PATTERN,
        mergeable_ranks={bytes(map(byte.__getitem__, token)): i
                         for token, i in spec["model"]["vocab"].items()},
        special_tokens={x["content"]: x["id"] for x in spec["added_tokens"]})


def token_ids(text: str, encoding: tiktoken.Encoding) -> np.ndarray:
    """Token ids of a text, special tokens in it read as such."""
    try:
        return encoding.encode_to_numpy(text, allowed_special="all")
    except ValueError:  # its pattern gives up on a million blanks in a row; slower, but never does
        return np.array(Tokenizer.from_file(encoding.name).encode(
            text, add_special_tokens=False).ids)


def tokenized_pieces(docs: DataFrame, capacity: int, end_id: int, tokenizer: str,
                     folder: str | None) -> DataFrame:
    """Token pieces of each document: (doc_id, piece, start, length, ids_crc32)."""
    send_few_rows(docs.sparkSession)
    rows = docs.select(docs["doc_id"].alias("id"), text_of(docs).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_encoding(tokenizer_path(tokenizer, folder))
        end = end_id.to_bytes(4, "little")
        for batch in batches:
            for part, texts in slices(batch):
                out = []
                for row, text in enumerate(texts):
                    ids = token_ids(text, encoding)
                    ids = memoryview(ids.astype("<u4").tobytes() + end)
                    n = len(ids) // 4
                    bounds = [0, *range(n % capacity or capacity, n, capacity), n]
                    out += [(row, i, a, b - a, zlib.crc32(ids[4 * a:4 * b]))
                            for i, (a, b) in enumerate(zip(bounds, bounds[1:]))]
                row, piece, *rest = zip(*out)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(row)), pa.array(piece, pa.int32()),
                     *(pa.array(x, pa.int64()) for x in rest)],
                    ["id", "piece", "start", "length", "ids_crc32"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"id {kind}, piece int, start bigint, length bigint, "
                                "ids_crc32 bigint").withColumnRenamed("id", "doc_id")


def pack_documents(docs: DataFrame, capacity: int = 1024, end_id: int = 2,
                   tokenizer: str = BYTE_BPE, folder: str | None = None) -> DataFrame:
    """Pack every document into sequences of at most ``capacity`` tokens.

    A document is its token ids and then ``end_id``; NULL and empty texts are that id alone.
    Only a longer document is cut, into pieces of ``capacity`` tokens of which the first may
    be shorter.  Returns one row per piece: doc_id, piece (from 0), start (ids before it),
    length, ids_crc32 (of its ids as little-endian 32-bit integers), sequence_id and offset
    within the sequence.  Repeated rows and NULL ids are packed like any other row.
    """
    spark = docs.sparkSession
    path = scratch_folder(spark, "pieces")
    tokenized_pieces(docs, capacity, end_id, tokenizer, folder).write.parquet(path)
    pieces = spark.read.parquet(path)

    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    table = spark.createDataFrame(
        places(plan_packing(counts, capacity)),
        "length bigint, first bigint, last bigint, sequence bigint, offset bigint")
    groups = spark.createDataFrame(
        [(length, -(-n // GROUP_ROWS)) for length, n in counts.items()],
        "length bigint, groups bigint")

    # Both small tables have a bounded size: at most one row per length, and one per length
    # in each pattern of the plan.
    grouped = pieces.join(F.broadcast(groups), "length").withColumn(
        "part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), "groups")).drop("groups")
    before = Window.partitionBy("length").orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = grouped.groupBy("length", "part").count().select(
        "length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("smaller"))
    within = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")
    numbered = (grouped.withColumn("number", F.row_number().over(within))
                .join(offsets, ["length", "part"])
                .withColumn("number", F.col("number") - 1 + F.col("smaller")))
    place = F.broadcast(table.withColumnRenamed("length", "of_length"))
    return numbered.join(place, (F.col("length") == F.col("of_length"))
                         & F.col("number").between(F.col("first"), F.col("last"))).select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.col("sequence") + F.col("number") - F.col("first")).alias("sequence_id"), "offset")
