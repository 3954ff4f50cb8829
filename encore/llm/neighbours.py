"""Approximate nearest neighbours by multi-index hashing of learned binary codes.

Vectors become bit strings: they are turned so that their signs lose as little as possible
(learned by alternating between signs and the best rotation towards them), once per 64 bits
from a different start.  A code is cut into substrings, and each substring has its own index.
Two codes within Hamming distance r agree on some substring up to a distance of r divided by
the number of substrings, so probing those nearby values finds every code within r.  What it
finds is ranked by the inner products of the original vectors.

Vectors and queries are dealt into blocks of bounded size; a task holds the index of one block
of vectors and answers one block of queries, and the best of all blocks are the result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Vectors that codes are learned from, at most: a uniform choice by hash of the id.
SAMPLE = 8_192
ROTATIONS = 2
SUBSTRINGS = 8
BLOCK = 8_192


class Codes:
    """Learned codes of ``64 * ROTATIONS`` bits, and the search radius that goes with them."""

    def __init__(self, sample: np.ndarray, largest: float, k: int, recall: float) -> None:
        self.largest = largest
        lifted = self.lift(sample)
        _, axes = np.linalg.eigh(lifted.T @ lifted)
        self.axes = axes[:, ::-1][:, :64]
        turned = lifted @ self.axes
        random = np.random.default_rng(7)
        self.rotations = []
        for _ in range(ROTATIONS):
            rotation = np.linalg.qr(random.normal(size=(turned.shape[1], 64)).T)[0].T \
                if turned.shape[1] < 64 else np.linalg.qr(random.normal(size=(64, 64)))[0]
            for _ in range(30):
                left, _, right = np.linalg.svd(turned.T @ np.sign(turned @ rotation),
                                               full_matrices=False)
                rotation = left @ right
            self.rotations.append(rotation)
        self.radius = self._radius(sample, k, recall)

    def lift(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        """Vectors of one length whose angles to a query order like the inner products: short
        vectors are filled up in an extra direction that no query has."""
        lengths = np.linalg.norm(vectors, axis=1)
        scaled = vectors / (lengths[:, None] if query else self.largest)
        rest = np.zeros(len(vectors)) if query else np.sqrt(
            np.maximum(0, 1 - (lengths / self.largest) ** 2))
        return np.column_stack([scaled, rest])

    def __call__(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        """Codes as rows of 64-bit words."""
        turned = self.lift(vectors, query) @ self.axes
        bits = np.column_stack([turned @ r > 0 for r in self.rotations])
        return np.packbits(bits, axis=1).view(np.uint64)

    def _radius(self, sample: np.ndarray, k: int, recall: float) -> int:
        """Distance within which the share ``recall`` of true neighbours lies in the sample.
        With more vectors the k nearest are nearer, so the share only grows."""
        queries = sample[:200]
        scores = queries @ sample.T
        np.fill_diagonal(scores, -np.inf)
        nearest = np.argsort(-scores, axis=1)[:, :min(k, max(1, len(sample) - 1))]
        distances = np.bitwise_count(
            self(queries, True)[:, None] ^ self(sample)[nearest]).sum(axis=2)
        return int(np.quantile(distances, recall, method="higher"))


class Index:
    """The substring indexes of one block of codes."""

    def __init__(self, codes: np.ndarray) -> None:
        self.codes = codes
        parts = codes.view(np.uint16)
        self.width = parts.shape[1]
        self.rows = np.argsort(parts, axis=0, kind="stable")
        self.values, self.starts = [], []
        for j in range(self.width):
            values, starts = np.unique(parts[self.rows[:, j], j], return_index=True)
            self.values.append(values)
            self.starts.append(np.append(starts, len(codes)))

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Rows of all codes within ``radius`` of ``code``."""
        found = np.zeros(len(self.codes), bool)
        for j, part in enumerate(code.view(np.uint16)):
            near = np.bitwise_count(self.values[j] ^ part) <= radius // self.width
            lengths = np.diff(self.starts[j])
            found[self.rows[np.repeat(near, lengths), j]] = True
        rows = np.flatnonzero(found)
        return rows[np.bitwise_count(self.codes[rows] ^ code).sum(axis=1) <= radius]


def usable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """(vec_id, vector) of rows with an id and a finite vector other than zero."""
    vector = F.col("vector")
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x)
                     & (F.abs(x) < float("inf")))
    return (vectors.select(vectors[id_column].cast("bigint").alias("vec_id"),
                           vectors[vector_column].cast("array<double>").alias("vector"))
            .where(F.col("vec_id").isNotNull() & sound & F.exists(vector, lambda x: x != 0)))


def nearest_neighbours(vectors: DataFrame, queries: F.Column, k: int = 20, recall: float = 0.97,
                       id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the largest inner products for each row that ``queries`` selects.

    ``queries`` is a condition on ``vec_id``.  Returns query_id, rank (from 1), vec_id and
    score, nearest first and ties by vec_id; rows with the query's own id are no candidates.
    Rows without an id, and vectors that are NULL, zero, not finite or of another length than
    most, take no part.  About the share ``recall`` of the true neighbours is found.
    """
    spark = vectors.sparkSession
    rows = usable(vectors, id_column, vector_column)
    schema = "query_id bigint, rank int, vec_id bigint, score double"
    sizes = rows.groupBy(F.size("vector").alias("n")).agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(queries, 1)).alias("queries"),
        F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)).alias("largest"))
    most = sizes.orderBy(F.desc("rows"), "n").first()
    if most is None or most["queries"] == 0:
        return spark.createDataFrame([], schema)
    rows = rows.where(F.size("vector") == most["n"])
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow()
    codes = Codes(matrix(sample, "vector"), most["largest"] ** 0.5, k, recall)

    blocks, askers = (-(-most[x] // BLOCK) for x in ("rows", "queries"))
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    stored = rows.withColumn("block", block(blocks)).withColumn("asker", every(askers))
    asked = (rows.where(queries).withColumn("asker", block(askers))
             .withColumn("block", every(blocks)))

    def search(stored: pa.Table, asked: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, ...]] = []
        if stored.num_rows and asked.num_rows:
            held, ids = matrix(stored, "vector"), np.array(stored["vec_id"])
            wanted, index = matrix(asked, "vector"), Index(codes(held))
            for query, code, vector in zip(np.array(asked["vec_id"]), codes(wanted, True), wanted):
                radius, found = codes.radius, np.empty(0, int)
                while len(found) < min(k + 1, len(ids)):
                    found, radius = index.within(code, radius), radius * 5 // 4 + 1
                found = found[ids[found] != query]
                scores = held[found] @ vector
                best = np.lexsort((ids[found], -scores))[:k]
                out.append((np.full(len(best), query), ids[found[best]], scores[best]))
        columns = [np.concatenate(c) for c in zip(*out)] or [np.empty(0)] * 3
        return pa.table({"query_id": pa.array(columns[0], pa.int64()),
                         "vec_id": pa.array(columns[1], pa.int64()),
                         "score": pa.array(columns[2], pa.float64())})

    found = (stored.groupBy("block", "asker").cogroup(asked.groupBy("block", "asker"))
             .applyInArrow(search, "query_id bigint, vec_id bigint, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def matrix(table: pa.Table, column: str) -> np.ndarray:
    """A list column of equal lengths as a matrix."""
    values = table[column].combine_chunks()
    return np.asarray(values.flatten(), float).reshape(len(values), -1)


def embedding_neighbours(vectors: DataFrame) -> DataFrame:
    """The 20 nearest others of every twentieth vector."""
    return nearest_neighbours(vectors, F.col("vec_id") % 20 == 0)
