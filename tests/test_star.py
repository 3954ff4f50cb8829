"""Star-schema builders on a hand-sized fixture, and properties of the fact ids."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from encore import loading, schemas
from encore.functions import time as tf
from encore.operators import keys, star
from encore.plans import warehouse as jobs
from encore.sources.tables import Warehouse
from tests.compare import assert_same_rows, rows_of

# Made-up catalogue files and log lines for the test.
SONG_FILES = [
    '{"song_id":"SO1","title":"One","duration":200.5,"year":2001,"num_songs":1,"artist_id":"AR1",'
    '"artist_name":"Alpha","artist_location":"Oslo","artist_latitude":59.91,"artist_longitude":10.75}',
    '{"song_id":"SO1","title":"One","duration":200.5,"year":2001,"num_songs":1,"artist_id":"AR1",'
    '"artist_name":"Alpha","artist_location":"Oslo","artist_latitude":59.91,"artist_longitude":10.75}',
    '{"song_id":"SO2","title":"Two","duration":180.25,"year":0,"num_songs":1,"artist_id":"AR1",'
    '"artist_name":"Alpha & Beta","artist_location":"","artist_latitude":null}',
    '{"song_id":"SO3","title":"Three","duration":99.125,"year":1999,"num_songs":1,"artist_id":"AR2",'
    '"artist_name":"Gamma","artist_location":"Lima","artist_latitude":-12.05,"artist_longitude":-77.04,'
    '"extra":true}',
]
EVENT_LINES = [
    '{"ts":1546128000100,"page":"NextSong","artist":"Alpha","song":"One","length":200.5,"userId":"7",'
    '"firstName":"Kim","lastName":"Lee","gender":"F","level":"free","sessionId":1,"itemInSession":3,'
    '"location":"Rome","userAgent":"ua1","registration":1540000000000.0}',
    '{"ts":1546300799999,"page":"NextSong","artist":"Gamma","song":"Three","length":99.125,'
    '"userId":"7","firstName":"Kim","lastName":"Lee","gender":"F","level":"paid","sessionId":2,'
    '"location":"Rome","userAgent":"ua1"}',
    '{"ts":1546128000900,"page":"NextSong","artist":"Gamma","song":"Three","length":99.126,'
    '"userId":"8","firstName":"Sam","lastName":"Roy","gender":"M","level":"free","sessionId":3}',
    '{"ts":1546300800000,"page":"Home","auth":"Logged Out","userId":"","level":"free","sessionId":4}',
    '{"ts":1609459200000,"page":"Home","artist":"Alpha & Beta","song":"Two","length":180.25,'
    '"userId":"8","firstName":"Sam","lastName":"Roy","gender":"M","level":"free","sessionId":5}',
    '{"ts":1609459200500,"page":"NextSong","artist":"alpha","song":"One","length":200.5,"userId":"8",'
    '"firstName":"Sam","lastName":"Roy","gender":"M","level":"free","sessionId":5}',
]
PATHS = [f"$['{'itemInSession' if n == 'iteminSession' else n}']" for n in schemas.STG_EVENTS.names]


@pytest.fixture()
def fixture_warehouse(spark, scratch):
    warehouse = Warehouse(spark, scratch)
    lines = spark.createDataFrame([("log/a.json", i + 1, t) for i, t in enumerate(EVENT_LINES)],
                                  "path string, line_no int, text string")
    files = spark.createDataFrame([(f"song/{i}.json", b) for i, b in enumerate(SONG_FILES)],
                                  "path string, body string")
    loading.reset_warehouse(warehouse)
    loading.stage_sources(warehouse, lines, PATHS, files, max_errors=0)
    return warehouse


def test_golden_star(spark, fixture_warehouse):
    events = fixture_warehouse.read("stg_events")
    catalog = fixture_warehouse.read("stg_songs")
    first = events.where("ts = 1546128000100").first()
    assert (first["iteminSession"], first["registration"]) == (3, 1540000000000)
    fact = star.songplays(events, catalog)
    t = dt.datetime
    assert_same_rows([r[1:] for r in rows_of(fact)], [
        (t(2018, 12, 30), "7", "free", "SO1", "AR1", 1, "Oslo", "ua1"),
        (t(2018, 12, 30), "7", "free", "SO1", "AR1", 1, "Oslo", "ua1"),
        (t(2018, 12, 31, 23, 59, 59), "7", "paid", "SO3", "AR2", 2, "Lima", "ua1"),
    ], "songplays")
    assert sorted(r[0] for r in rows_of(fact)) == [1, 2, 3]
    assert_same_rows(rows_of(star.time_dimension(events)), [
        (t(2018, 12, 30), 0, 30, 52, 12, 2018, 0),
        (t(2018, 12, 31, 23, 59, 59), 23, 31, 1, 12, 2018, 1),
        (t(2019, 1, 1), 0, 1, 1, 1, 2019, 2),
        (t(2021, 1, 1), 0, 1, 53, 1, 2021, 5),
    ], "times")
    users = {(r["user_id"], r["level"]) for r in star.users_dimension(events).collect()}
    assert users == {("7", "free"), ("7", "paid"), ("8", "free"), ("", "free")}
    assert star.songs_dimension(catalog).count() == 3
    artists = [r["artist_id"] for r in star.artists_dimension(catalog).collect()]
    assert sorted(artists) == ["AR1", "AR1", "AR2"]
    coords = {r["artist_latitude"] for r in catalog.collect()}
    assert coords == {"59.91", None, "-12.05"}


def test_build_twice_without_reset_stops_at_event_times(spark, fixture_warehouse):
    loading.build_star(fixture_warehouse)
    before = fixture_warehouse.read("songplays").count()
    with pytest.raises(RuntimeError):
        loading.build_star(fixture_warehouse)
    assert fixture_warehouse.read("songplays").count() == before


def test_stored_star_is_text_as_declared(spark, fixture_warehouse):
    loading.build_star(fixture_warehouse)
    times = {tuple(r) for r in fixture_warehouse.read("times").collect()}
    assert ("2018-12-31 23:59:59", "23", "31", "1", "12", "2018", "1") in times
    assert fixture_warehouse.read("songplays").schema == schemas.SONGPLAYS_STORED


def test_dense_ids_split_heavily_repeated_rows(spark):
    df = spark.range(0, 50).select(F.lit("same").alias("v")).unionByName(
        spark.createDataFrame([("other",), (None,)], "v string"))
    numbered = keys.with_dense_id(df, "id", start=10, chunk=7)
    ids = sorted(r["id"] for r in numbered.collect())
    assert ids == list(range(10, 62))


def test_full_refresh_is_repeatable(spark, small):
    first = {(r[0], r[2]) for r in jobs.full_refresh(spark, small).collect()}
    second = {(r[0], r[2]) for r in jobs.full_refresh(spark, small).collect()}
    assert first == second
    assert {name for name, _ in first} == {s.name for s in schemas.WAREHOUSE_TABLES}


def test_empty_inputs_give_empty_tables(spark, scratch):
    warehouse = Warehouse(spark, scratch)
    lines = spark.createDataFrame([], "path string, line_no int, text string")
    files = spark.createDataFrame([], "path string, body string")
    report = loading.full_refresh(warehouse, lines, PATHS, files, max_errors=0)
    assert {(name, n) for name, _, n in report} == {
        (spec.name, 0) for spec in schemas.WAREHOUSE_TABLES}
    assert warehouse.read("songplays").schema == schemas.SONGPLAYS_STORED


def test_negative_epoch_milliseconds_truncate_toward_zero(spark):
    row = spark.createDataFrame([(-1500,), (1999,)], "ts long").select(
        tf.epoch_ms_to_second("ts").alias("t")).collect()
    assert [r["t"] for r in row] == [dt.datetime(1969, 12, 31, 23, 59, 59),
                                     dt.datetime(1970, 1, 1, 0, 0, 1)]


def test_failed_refresh_leaves_failed_status(spark, scratch):
    warehouse = Warehouse(spark, scratch)
    # A made-up truncated log line.
    lines = spark.createDataFrame([("log/a.json", 1, '{"ts": ')],
                                  "path string, line_no int, text string")
    files = spark.createDataFrame([], "path string, body string")
    with pytest.raises(RuntimeError, match="stg_events"):
        loading.full_refresh(warehouse, lines, PATHS, files, max_errors=0)
    status = {r["table_name"]: r["status"] for r in warehouse.read("refresh_status").collect()}
    assert status["stg_events"] == "failed" and status["songplays"] == "failed"


@pytest.mark.parametrize("step", ["load_events", "load_songs", "build_star", "table_counts"])
def test_failed_refresh_keeps_the_last_good_tables(spark, small, scratch, monkeypatch, step):
    inputs = jobs.raw_inputs(spark, small)
    report = loading.full_refresh(Warehouse(spark, scratch), *inputs, max_errors=None)
    work = getattr(loading, step)

    def fail_afterwards(*args, **kw):
        work(*args, **kw)
        raise OSError("disk full")

    monkeypatch.setattr(loading, step, fail_afterwards)
    failed = Warehouse(spark, scratch)  # as a scheduled job starts
    with pytest.raises((RuntimeError, OSError)):
        loading.full_refresh(failed, *inputs, max_errors=None)
    monkeypatch.undo()
    for warehouse in (failed, Warehouse.open(spark, scratch)):
        counts = loading.table_counts(warehouse).collect()
        assert {(r[0], r[1]) for r in counts} == {(name, n) for name, _, n in report}
    if step.startswith("load"):  # later, each table had been built
        assert "failed" in {r["status"] for r in failed.read("refresh_status").collect()}


def test_warehouse_reopens_in_a_later_job(spark, fixture_warehouse):
    loading.build_star(fixture_warehouse)
    again = Warehouse.open(spark, fixture_warehouse.root)
    assert again.generation == fixture_warehouse.generation
    for spec in schemas.WAREHOUSE_TABLES:
        assert again.read(spec.name).count() == fixture_warehouse.read(spec.name).count()
    loading.reset_warehouse(again)
    fresh = Warehouse.open(spark, fixture_warehouse.root)
    assert fresh.generation == again.generation and fresh.read("stg_events").count() == 0


def test_rows_are_numbered_with_one_shuffle(spark, monkeypatch):
    rows = [(None, 1), ("a", None), ("a", 2), ("a", 2), ("a", 2), ("", 0), (None, None), (None, None)]
    df = spark.createDataFrame(rows * 3, "name string, n int")
    collapsed = rows_of(keys.with_dense_id(df, "id", buckets=4, chunk=2))
    monkeypatch.setattr(keys, "materialize", lambda stored: stored)
    numbered = keys.with_dense_id(df, "id", buckets=4)
    assert_same_rows(rows_of(numbered), collapsed)
    assert sorted(r["id"] for r in numbered.collect()) == list(range(1, 25))
    assert keys.with_dense_id(df.limit(0), "id").isEmpty()
    plan = numbered._jdf.queryExecution().executedPlan().toString()
    assert set(re.findall(r"hashpartitioning\((\w+)#", plan)) == {"_bucket"}
