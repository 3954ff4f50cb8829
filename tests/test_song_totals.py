"""Song totals after signed changes equal a recount from scratch."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from encore import schemas
from encore.functions.time import utc_date
from encore.operators import song_totals
from encore.plans import incremental
from encore.plans import warehouse as jobs
from encore.plans.warehouse import new_warehouse
from encore.sources.tables import read_table
from tests.compare import assert_same_rows, rows_of


@pytest.mark.parametrize("which", ["small", "odd"])
def test_totals_equal_a_recount(spark, request, which):
    folder = request.getfixturevalue(which)
    names = schemas.STG_EVENTS.names
    plays = (read_table(spark, folder, "listen_events").select(names)
             .union(jobs.stage_events_json(spark, folder).select(names)).distinct()
             .where("page = 'NextSong' AND ts IS NOT NULL"))
    keys = ["song_id", "artist_name", "title", "duration"]
    songs = read_table(spark, folder, "song_catalog").select(keys).union(
        jobs.stage_songs_json(spark, folder).select(keys)).distinct().where("song_id IS NOT NULL")
    expected = plays.join(songs, F.expr(
        "artist = artist_name AND song = title AND length = duration")).groupBy(
        "song_id", utc_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("plays"), F.countDistinct(F.expr("nullif(userId, '')")).alias("l"))
    assert_same_rows(rows_of(incremental.current_song_totals(spark, folder)), rows_of(expected))


def test_changes_in_any_order_repeated_and_withdrawn(spark):
    rng = random.Random(4)
    warehouse, counts = new_warehouse(spark), defaultdict(int)
    for number in rng.sample(range(6), 6):
        rows = []
        for _ in range(40):
            key = (rng.choice("abc"), rng.randint(1, 3), rng.choice(["u", "v", "w", None]))
            n = -counts[key] if counts[key] and rng.random() < 0.5 else rng.randint(1, 3)
            counts[key] += n
            rows.append((*key, n))
        changed = spark.createDataFrame(rows, "song_id string, d int, user_id string, n bigint").select(
            "song_id", F.date_from_unix_date("d").alias("day"), "user_id", "n")
        song_totals.apply_changes(warehouse, number, changed)
        song_totals.apply_changes(warehouse, number, changed)  # a rerun changes nothing
        expected = defaultdict(lambda: [0, 0])
        for (song, day, user), n in counts.items():
            if n:
                expected[song, day][0] += n
                expected[song, day][1] += user is not None
        found = warehouse.read(song_totals.TOTALS).select(
            "song_id", F.unix_date("day"), "plays", "listeners")
        assert_same_rows(rows_of(found), [(*k, *v) for k, v in expected.items()])


def test_daily_plays_tell_rows_apart_by_every_column(spark):
    names = schemas.STG_EVENTS.names
    play = dict.fromkeys(names) | {"artist": "A", "song": "S", "length": 0.0, "ts": 5, "userId": "u"}
    log = [play, play, play, play | {"level": "free"}, play | {"userId": ""}, play | {"userId": None},
           play | {"length": -0.0, "sessionId": 1}, play | {"ts": None}]
    new = [play, play | {"level": "paid"}, play | {"level": "paid"}, play | {"level": ""}]
    frame = lambda rows: spark.createDataFrame([tuple(r[c] for c in names) for r in rows],
                                               schemas.STG_EVENTS)
    found = song_totals.daily_plays(frame(log), frame(new)).select("user_id", "old", "arrived", "repeated")
    assert_same_rows(rows_of(found), [("u", 5, 2, -2), (None, 2, 0, 0)])


def test_plays_are_matched_once_for_all_sets_of_changes(spark):
    plays = spark.createDataFrame(
        [("A", "S", 1.0, "u", 3, 1, -1), ("A", "S", 1.0, None, 0, 2, 0), ("B", "T", 2.0, "u", 2, 0, -1),
         (None, "S", 1.0, "u", 5, 5, 0), ("C", "X", 3.0, "v", 1, 1, 0)],
        "artist string, song string, length double, user_id string, old bigint, arrived bigint, "
        "repeated bigint").withColumn("day", F.lit("2020-01-02").cast("date"))
    names = spark.createDataFrame(
        [("s1", "A", "S", 1.0), ("s2", "A", "S", 1.0), ("s3", None, "S", 1.0), ("s1", "B", "T", 2.0)],
        "song_id string, artist_name string, title string, duration double")
    late = names.where("artist_name = 'B'")
    found = song_totals.changes(plays, names.subtract(late), late)
    assert_same_rows(rows_of(found.select("number", "song_id", "user_id", "n")), [
        ("0", "s1", "u", 3), ("0", "s2", "u", 3), ("1", "s1", "u", 1), ("1", "s2", "u", 1),
        ("1", "s1", None, 2), ("1", "s2", None, 2), ("2", "s1", "u", 2),
        ("3", "s1", "u", -2), ("3", "s2", "u", -1)])
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join Inner") == 1
    assert song_totals.changes(plays.limit(0), names, late).isEmpty()
