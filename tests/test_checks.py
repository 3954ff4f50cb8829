"""Constraint checks, quarantine and recovery on rows with planted faults."""

from __future__ import annotations

import glob
import itertools
from collections import defaultdict
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from encore import loading, schemas
from encore.operators import activity, relational, star
from encore.plans import warehouse as jobs
from encore.sources.tables import Warehouse, read_table
from tests.compare import assert_same_rows, rows_of

USERS = schemas.TableSpec("users", schemas.USERS_TABLE.schema, not_null=("user_id",),
                          max_bytes={"level": 4})


def _users(spark):
    rows = [("1", "A", "B", "F", "free"), (None, "C", "D", "F", "paid"), ("2", "É", "F", "M", "freé")]
    return spark.createDataFrame(rows, "user_id string, first_name string, last_name string, "
                                       "gender string, level string")


def test_build_quarantines_planted_rows(spark, small, scratch):
    warehouse = Warehouse(spark, scratch)
    loading.reset_warehouse(warehouse)
    catalog = read_table(spark, small, "song_catalog")
    long_id = "S" * 2000
    planted = catalog.limit(1).withColumn("song_id", F.lit(long_id))
    warehouse.append(catalog.unionByName(planted), schemas.STAGING_SONGS.name)
    warehouse.append(read_table(spark, small, "listen_events"), schemas.STAGING_EVENTS.name)
    report = dict(loading.build_star(warehouse))
    bad = warehouse.read(loading.QUARANTINE).where("table_name = 'songs'").collect()
    widths = schemas.SONGS_TABLE.max_bytes
    if widths.get("song_id", 10**6) < 2000:
        assert any(long_id in r["text"] for r in bad)
    counts = {r["table_name"]: r["row_count"] for r in loading.table_counts(warehouse).collect()}
    assert {name: counts[name] for name in report} == report


def test_ingest_after_a_stop_records_bad_lines_once(spark, small, scratch, monkeypatch):
    lines, paths, _ = jobs.raw_inputs(spark, small)
    whole = Warehouse(spark, f"{scratch}/whole")
    loading.reset_warehouse(whole)
    expected = rows_of(loading.ingest_new_files(whole, lines, paths, "ledger"))

    warehouse = Warehouse(spark, f"{scratch}/stopped")
    loading.reset_warehouse(warehouse)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(loading, "quarantine_rows", stop)
        with pytest.raises(KeyboardInterrupt):
            loading.ingest_new_files(warehouse, lines, paths, "ledger")
    assert sorted(rows_of(loading.ingest_new_files(warehouse, lines, paths, "ledger"))) == sorted(expected)
    for table, schema in (("stg_events", schemas.STG_EVENTS), (loading.QUARANTINE, schemas.QUARANTINE)):
        assert_same_rows(rows_of(warehouse.read(table, schema)), rows_of(whole.read(table, schema)), table)


def test_failed_refresh_names_the_table_and_marks_only_unwritten_ones(spark, small, scratch, monkeypatch):
    lines, paths, files = jobs.raw_inputs(spark, small)
    warehouse = Warehouse(spark, scratch)
    broken = lambda catalog: catalog.select(F.raise_error(F.lit("planted")).cast("string").alias("artist_id"),
                                            *[F.lit(None).cast("string").alias(c) for c in (
                                                "name", "location", "latitude", "longitude")])
    monkeypatch.setattr(star, "artists_candidates", broken)
    with pytest.raises(RuntimeError, match="artists"):
        loading.full_refresh(warehouse, lines, paths, files, None)
    status = {r["table_name"]: r["status"] for r in warehouse.read(loading.REFRESH_STATUS).collect()}
    assert status.pop("artists") == "failed" and set(status.values()) == {"ok"}


def test_subtotals_copy_counts_and_not_plays(spark):
    day = datetime(2020, 5, 6)
    plays = [(day, "u", "F", 1994, "A")] * 3 + [
        (day, "u", None, 1994, "a"), (day, "", "F", 0, "A"), (None, None, None, None, None),
        (datetime(2020, 6, 1), "v", "F", 2001, "A"), (datetime(2019, 5, 6), "u", "F", 1999, None)]
    found = relational.songplay_subtotals(spark.createDataFrame(
        plays, "start_time timestamp_ntz, user_id string, gender string, song_year int, artist_name string"))
    expected = defaultdict(list)
    for start, user, gender, year, artist in plays:
        month = (start.year, start.month) if start else (None, None)
        decade = year - year % 10 if year else None
        for m, g, d in itertools.product([False, True], repeat=3):
            by = ",".join(itertools.compress(["month", "gender", "decade"], [m, g, d]))
            expected[by, *(month if m else (None, None)), gender if g else None,
                     decade if d else None].append((user, artist))
    assert_same_rows(rows_of(found), [
        (*group, len(rows), len({u for u, _ in rows if u}), len({a for _, a in rows if a is not None}))
        for group, rows in expected.items()])
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert [line.count("], [") for line in plan.splitlines() if "Expand" in line] == [2]


def test_one_dominant_listener_counts_as_any_other(spark):
    rows = [("77", t, "NextSong") for t in range(1000)] + [("77", 600, "Cancellation Confirmation"),
                                                           ("1", 5, "NextSong"), ("1", 9, "Cancellation Confirmation")]
    events = spark.createDataFrame([(u, t, p, "paid") for u, t, p in rows],
                                   "userId string, ts bigint, page string, level string")
    got = {r["user_id"]: r["plays"] for r in activity.churned_users(events).collect()}
    assert got == {"77": 600, "1": 1}


def test_published_tables_are_selectable_and_switch_to_new_data(spark, small, scratch):
    described = jobs.publish_star_schema(spark, small)
    first = rows_of(described)
    assert len({(r["table_name"], r["column_name"]) for r in described.collect()}) == len(first)
    plays = spark.sql(f"SELECT count(*) FROM {jobs.PUBLISHED_SCHEMA}.songplays").first()[0]
    assert plays == star.songplay_rows(read_table(spark, small, "listen_events"),
                                       read_table(spark, small, "song_catalog")).count()
    assert sorted(rows_of(jobs.publish_star_schema(spark, small))) == sorted(first)
    empty = Warehouse(spark, scratch)
    loading.reset_warehouse(empty)
    loading.publish(empty, jobs.PUBLISHED_SCHEMA)
    assert spark.table(f"{jobs.PUBLISHED_SCHEMA}.songplays").count() == 0
