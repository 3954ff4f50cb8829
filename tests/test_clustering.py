"""Clustered fact files: even, whole, and a lookup reads only a part of them."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from encore.operators import clustering, star
from encore.plans import incremental
from encore.sources.tables import read_table
from tests.compare import assert_same_rows, rows_of


def files_per_value(rows, column):
    """Mean share of files whose range holds a value, over the column's distinct values."""
    files = {}
    for r in rows:
        files.setdefault(r["file"], []).append(r[column])
    ranges = [(min(v), max(v)) for v in ([x for x in f if x is not None] for f in files.values()) if v]
    values = {r[column] for r in rows if r[column] is not None}
    return sum(low <= v <= high for v in values for low, high in ranges) / len(values) / len(files)


def test_lookups_read_part_of_the_fact(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    stored = incremental.cluster_fact_for_lookups(spark, folder)
    rows = stored.collect()
    assert_same_rows(rows_of(stored.drop("file")), rows_of(star.songplays(
        read_table(spark, folder, "listen_events"), read_table(spark, folder, "song_catalog"))))
    sizes = {}
    for r in rows:
        sizes[r["file"]] = sizes.get(r["file"], 0) + 1
    assert set(sizes) == set(range(1, 65)) and max(sizes.values()) < 1.5 * len(rows) / 64
    for column in ("start_time", "user_id", "song_id"):
        assert files_per_value(rows, column) < 0.35


def test_frequent_values_and_nulls_stay_even(spark):
    rows = spark.range(20_000).select(
        "id", F.when(F.col("id") % 3 > 0, "hot").otherwise(F.col("id").cast("string")).alias("a"),
        F.when(F.col("id") % 2 > 0, F.col("id") % 50).alias("b"), F.lit(None).cast("int").alias("c"))
    placed = clustering.clustered_files(rows, ["a", "b", "c"], "id", 12).withColumn(
        "file", F.spark_partition_id())
    sizes = [r["count"] for r in placed.groupBy("file").count().collect()]
    assert len(sizes) == 12 and sum(sizes) == 20_000 and max(sizes) < 1.4 * 20_000 / 12
    assert clustering.clustered_files(rows.limit(0), ["a", "b"], "id", 5).count() == 0
    assert clustering.clustered_files(rows.limit(3), ["a", "b"], "id", 5).count() == 3
