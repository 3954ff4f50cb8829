"""Neighbours found against a full ranking."""

import numpy as np
from pyspark.sql import functions as F

from encore.llm import neighbours

SCHEMA = "vec_id bigint, embedding array<float>, score int, block string"


def table(spark, rows):
    return spark.createDataFrame([(i, v, 0, "b") for i, v in rows], SCHEMA)


def test_recall_and_scores(spark):
    chance = np.random.default_rng(5)
    centres = chance.normal(size=(12, 32))
    vectors = centres[chance.integers(0, 12, 3000)] + chance.normal(size=(3000, 32))
    vectors[:40] = vectors[100]  # a group of equal vectors
    vectors = (vectors * chance.uniform(0.5, 1.5, (3000, 1))).astype(np.float32)
    vectors[:40] = vectors[100]
    bad = [(5000, None), (5020, [0.0] * 32), (5040, [float("nan")] * 32), (5060, [1.0] * 3),
           (5080, [None] + [1.0] * 31), (5100, [float("inf")] * 32), (None, [1.0] * 32)]
    found = neighbours.embedding_neighbours(
        table(spark, [(i, v.tolist()) for i, v in enumerate(vectors)] + bad)).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r["query_id"], r["rank"])):
        got.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    exact, hits = vectors.astype(float), 0
    for query in range(0, 3000, 20):
        scores = exact @ exact[query]
        order = [i for i in np.lexsort((np.arange(3000), -scores)) if i != query][:20]
        rows = got.pop(query)
        assert [r for r, _, _ in rows] == list(range(1, 21))
        assert all(abs(s - scores[i]) < 1e-9 for _, i, s in rows)
        assert rows == sorted(rows, key=lambda r: (-r[2], r[1]))
        hits += len({i for _, i, _ in rows} & set(order))
    assert not got
    assert hits / (150 * 20) >= 0.9


def test_every_code_within_the_radius_is_found():
    chance = np.random.default_rng(2)
    codes = chance.integers(0, 1 << 63, (500, 2)).astype(np.uint64)
    codes[:100] = codes[0] ^ (np.uint64(1) << chance.integers(0, 63, (100, 2)).astype(np.uint64))
    index = neighbours.Index(codes)
    for radius in (0, 3, 20, 60):
        distances = np.bitwise_count(codes ^ codes[3]).sum(axis=1)
        assert index.within(codes[3], radius).tolist() == np.flatnonzero(distances <= radius).tolist()


def test_few_vectors(spark):
    few = table(spark, [(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [0.5, 0.5])])
    rows = neighbours.nearest_neighbours(few, F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in sorted(rows)] == [(0, 1, 1, 0.5), (0, 2, 2, 0.5)]
    assert neighbours.embedding_neighbours(table(spark, [])).count() == 0
    assert neighbours.embedding_neighbours(table(spark, [(1, [1.0])])).count() == 0
