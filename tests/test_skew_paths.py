"""The hot-key code paths (split groups, bucketed runs, chunked ids, checked
broadcasts) give the same results as their direct versions."""

from __future__ import annotations

import itertools
import os
import random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from encore.operators import activity, playstats, relational
from encore.schemas import STG_EVENTS
from encore.sources import files, raw_json
from encore.streaming import jobs, sinks
from tests.compare import assert_same_rows, rows_of


def test_pairs_of_a_split_group_match_all_pairs(spark):
    rng = random.Random(3)
    # Made-up groups: one hot group with many items and a few small ones.
    rows = {("hot", f"i{n:03d}") for n in range(120)}
    rows |= {(f"g{g}", f"i{rng.randrange(150):03d}") for g in range(30) for _ in range(5)}
    df = spark.createDataFrame(sorted(rows), "grp string, item string")
    got = playstats.pairs_within_groups(df, "grp", "item", cell=10).select(
        "grp", "item_a", "item_b")
    expected = []
    by_group = {}
    for g, i in rows:
        by_group.setdefault(g, []).append(i)
    for g, items in by_group.items():
        expected += [(g, a, b) for a, b in itertools.combinations(sorted(items), 2)]
    assert_same_rows(rows_of(got), expected, "pairs")


def test_json_folder_stream_stages_each_file_once(spark, small, scratch):
    lines = pq.read_table(os.path.join(small, "event_json_lines.parquet")).to_pylist()
    paths = [f"$['{'itemInSession' if n == 'iteminSession' else n}']" for n in STG_EVENTS.names]
    by_file = {}
    for line in lines:
        by_file.setdefault(line["path"], []).append(line)
    incoming = os.path.join(scratch, "incoming")
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    names = sorted(by_file)
    for batch in (names[:3], names[3:]):
        for path in batch:
            target = os.path.join(incoming, path)
            os.makedirs(os.path.dirname(target), exist_ok=True)
            body = "\n".join(r["text"] for r in sorted(by_file[path], key=lambda r: r["line_no"]))
            with open(target, "w", encoding="utf-8") as handle:
                handle.write(body + "\n")
        jobs.run_until_drained(jobs.stage_events(
            files.event_lines_stream(spark, incoming), paths, out, out + "-bad", ck))
    staged = sinks.read_batches(spark, out)
    table_lines = spark.read.parquet(os.path.join(small, "event_json_lines.parquet"))
    expected = raw_json.good_rows(raw_json.parse_event_lines(table_lines, paths), STG_EVENTS)
    assert_same_rows(rows_of(staged), rows_of(expected), "staged from folder")


def test_session_scans_in_small_buckets_match_whole_sessions(spark, small):
    events = spark.read.parquet(os.path.join(small, "listen_events.parquet"))
    assert_same_rows(rows_of(activity.feedback_by_song(events, chunk=3)),
                     rows_of(activity.feedback_by_song(events)), "feedback")
    assert_same_rows(rows_of(activity.page_transitions(events, chunk=3)),
                     rows_of(activity.page_transitions(events)), "transitions")


def test_plays_of_a_popular_song_are_matched_in_several_tasks(spark):
    # Made-up plays: most are of one song, which the catalogue lists twice.
    plays = spark.range(4000).select(
        F.col("id").alias("ts"), (F.col("id") % 50).cast("string").alias("userId"),
        (F.col("id") % 70).cast("int").alias("sessionId"), F.lit("A").alias("artist"),
        F.when(F.col("id") % 10 == 0, F.concat(F.lit("s"), F.col("id") % 90)).when(
            F.col("id") % 10 < 9, F.lit("hit")).alias("song"), F.lit(1.5).alias("length"))
    catalog = spark.createDataFrame(
        [("A", "hit", 1.5, "1"), ("A", "hit", 1.5, "2"), ("A", "hit", 2.5, "3"), ("A", "s10", 1.5, "4"),
         ("A", None, 1.5, "5")], "artist_name string, title string, duration double, song_id string")
    got = relational.match_plays(plays.hint("merge"), catalog, at_least=1000, parts=16).select(
        "e.ts", "c.song_id", F.spark_partition_id().alias("task"))
    direct = relational.match_catalog(plays, catalog).select("e.ts", "c.song_id")
    assert_same_rows(rows_of(got.drop("task")), rows_of(direct), "matches")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        most = got.groupBy("task").count().agg(F.max("count")).first()[0]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert most < direct.count() / 2


def test_page_transitions_with_shared_positions(spark):
    # Made-up log: a session with gaps, repeated rows and two rows at one position.
    rows = [(1, 0, "Home", "a"), (1, 0, "Home", "a"), (1, 0, "Home", None), (1, 2, None, "a"), (1, 9, "Help", "a"),
            (1, 9, "Home", "a"), (1, None, "Home", "a"), (None, 1, "Home", "a"), (2, 5, "Home", "a")]
    events = spark.createDataFrame(rows, "sessionId int, iteminSession int, page string, userId string")
    for chunk in (1, 3, 1000):
        got = {tuple(r) for r in activity.page_transitions(events, chunk).collect()}
        assert got == {("Home", None, 2), (None, "Help", 1), (None, "Home", 1)}
