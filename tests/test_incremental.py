"""Incremental merges, layouts and exports keep exactly the rows they promise."""

from __future__ import annotations

import glob
import math
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from encore import loading, schemas
from encore.operators import activity, star
from encore.plans import incremental
from encore.plans import warehouse as jobs
from encore.sources.tables import Warehouse, read_table
from tests import json_rules as ref
from tests.compare import assert_same_rows, rows_of


def _batch(spark, folder, scratch):
    lines, paths, _ = jobs.raw_inputs(spark, folder)
    warehouse = Warehouse(spark, scratch)
    loading.reset_warehouse(warehouse)
    loading.load_events(warehouse, lines, paths, None)
    return warehouse.read("stg_events", schemas.STG_EVENTS)


def test_upsert_users_equals_latest_over_both_inputs(spark, small, scratch):
    merged = incremental.upsert_users_latest(spark, small)
    both = read_table(spark, small, "listen_events").unionByName(
        _batch(spark, small, scratch))
    assert_same_rows(rows_of(merged), rows_of(activity.users_latest_tier(both)), "users")


def test_merge_new_times_adds_only_missing_seconds(spark, small, scratch):
    added = incremental.merge_new_times(spark, small)
    stored = star.time_dimension(read_table(spark, small, "listen_events"))
    expected = star.time_dimension(_batch(spark, small, scratch)).join(
        stored.select("start_time"), "start_time", "left_anti")
    assert_same_rows(rows_of(added), rows_of(expected), "times")


def test_upsert_songs_last_file_wins(spark, small):
    table = {r["song_id"]: r for r in incremental.upsert_songs_from_files(spark, small).collect()}
    catalog = pq.read_table(os.path.join(small, "song_catalog.parquet")).to_pylist()
    expected = {}

    def order(r):
        return tuple((v is not None, v) for v in (r["title"], r["artist_id"], r["year"],
                                                  r["duration"]))

    for r in catalog:
        if r["song_id"] is not None and (r["song_id"] not in expected
                                         or order(r) > order(expected[r["song_id"]])):
            expected[r["song_id"]] = dict(r, source=None)
    raw = pq.read_table(os.path.join(small, "song_json_files.parquet")).to_pylist()
    for f in sorted(raw, key=lambda f: (f["modified_at"], f["path"])):
        outcome, row = ref.classify(f["body"], ref.SONG_COLUMNS)
        if outcome == "good":
            values = dict(zip([c for c, _ in ref.SONG_COLUMNS], row))
            if values["song_id"] is not None:
                expected[values["song_id"]] = dict(values, source=f["path"])
    assert set(table) == set(expected)
    for song, row in expected.items():
        got = table[song]
        assert (got["title"], got["artist_id"], got["year"], got["source"]) == (
            row["title"], row["artist_id"], row["year"], row["source"])
        assert math.isclose(got["duration"], row["duration"])


def test_partitioned_export_reads_back(spark, small):
    report = incremental.export_star_partitioned(spark, small)
    counts = {(r[0], r[1], r[2]): r[3] for r in report.collect()}
    fact = star.songplay_rows(read_table(spark, small, "listen_events"),
                              read_table(spark, small, "song_catalog"))
    by_month = fact.groupBy(F.year("start_time"), F.month("start_time")).count().collect()
    assert {(y, m): n for y, m, n in by_month} == {
        (y, m): n for (t, y, m), n in counts.items() if t == "songplays"}


def test_ingest_twice_adds_nothing(spark, small, scratch):
    lines, paths, _ = jobs.raw_inputs(spark, small)
    warehouse = Warehouse(spark, scratch)
    loading.reset_warehouse(warehouse)
    first = loading.ingest_new_files(warehouse, lines, paths, "ledger")
    staged = warehouse.read("stg_events", schemas.STG_EVENTS).count()
    assert first.count() == lines.select("path").distinct().count()
    second = loading.ingest_new_files(warehouse, lines, paths, "ledger")
    assert second.count() == 0
    assert warehouse.read("stg_events", schemas.STG_EVENTS).count() == staged


def test_cancelled_listeners_are_erased_everywhere(spark, small):
    before = read_table(spark, small, "listen_events")
    after = jobs.erase_cancelled_listeners(spark, small)
    assert after.schema == before.schema
    gone = {r["userId"] for r in before.where("page = 'Cancellation Confirmation' AND userId <> ''").collect()}
    assert gone and not gone & {r["userId"] for r in after.select("userId").distinct().collect()}
    assert after.select("userId").distinct().count() == before.select("userId").distinct().count()
    kept = before.where(~F.col("userId").isin(*gone))
    erased = F.col("userId").startswith("erased-")
    assert_same_rows(rows_of(after.where(~erased)), rows_of(kept), "others")
    open_columns = ["ts", "sessionId", "iteminSession", "page", "song", "level"]
    assert_same_rows(rows_of(after.where(erased).select(open_columns)),
                     rows_of(before.where(F.col("userId").isin(*gone)).select(open_columns)), "erased")
    assert after.where(erased & F.coalesce("firstName", "lastName", "gender", "location", "userAgent",
                                           F.col("registration").cast("string")).isNotNull()).count() == 0
