"""The Spark JSON loaders agree with a plain-Python reading of the same rules."""

from __future__ import annotations

import json
import os

import pyarrow.parquet as pq
import pytest

from encore import loading
from encore.__main__ import main
from encore.plans import warehouse as jobs
from encore.schemas import STG_EVENTS
from encore.sources import files, raw_json
from encore.sources.tables import Warehouse, read_table
from tests import json_rules as ref
from tests.compare import assert_same_rows, rows_of


def _expected_events(folder):
    paths = pq.read_table(os.path.join(folder, "event_json_paths.parquet")).to_pylist()
    keys = ref.event_keys([r["path"] for r in sorted(paths, key=lambda r: r["pos"])])
    lines = pq.read_table(os.path.join(folder, "event_json_lines.parquet")).to_pylist()
    good, bad = [], []
    for line in lines:
        outcome, row = ref.classify(line["text"], ref.EVENT_COLUMNS, keys, ref.WIDTHS)
        if outcome == "good":
            good.append(row)
        elif outcome != "empty":
            bad.append((line["path"], line["line_no"], outcome))
    return good, bad


def _expected_songs(folder):
    good, bad = [], []
    for f in pq.read_table(os.path.join(folder, "song_json_files.parquet")).to_pylist():
        outcome, row = ref.classify(f["body"], ref.SONG_COLUMNS)
        if outcome == "good":
            good.append(row)
        elif outcome != "empty":
            bad.append((f["path"], outcome))
    return good, bad


@pytest.mark.parametrize("which", ["small", "odd"])
def test_event_lines_stage_like_python_rules(spark, request, which):
    folder = request.getfixturevalue(which)
    good, bad = _expected_events(folder)
    assert_same_rows(rows_of(jobs.stage_events_json(spark, folder)), good, "staged events")
    assert_same_rows(rows_of(jobs.quarantine_bad_event_lines(spark, folder)), bad, "bad lines")


@pytest.mark.parametrize("which", ["small", "odd"])
def test_song_files_stage_like_python_rules(spark, request, which):
    folder = request.getfixturevalue(which)
    good, bad = _expected_songs(folder)
    assert_same_rows(rows_of(jobs.stage_songs_json(spark, folder)), good, "staged songs")
    assert_same_rows(rows_of(jobs.quarantine_bad_song_files(spark, folder)), bad, "bad files")


# Made-up lines for the test: one good line, then one per failure reason.
ODD_LINES = [
    ('{"ts": 1, "sessionId": "12", "itemInSession": 1.0, "registration": 1540000000000.0, '
     '"length": "2.5", "userId": "", "extra": {"deep": [1]}}', "good"),
    ('{"ts": 1}{"ts": 2}', "multiple_values"),
    ('{"ts": 1} {"ts": 2}', "multiple_values"),
    ('{"ts": 1} trailing', "not_json"),
    ('{"ts": 1}] trailing', "not_json"),
    ('{"ts": 1}], [2', "not_json"),
    ('{"ts": ', "not_json"),
    ('{"ts": 1.0E10, "registration": 1.540919166796E12, "x": 1, "x": {"y": 2}}', "good"),
    ('{"ts": 1E-12}', "bad_type"),
    ('{"ts": 1.5E0}', "bad_type"),
    ('{"sessionId": 1E10}', "bad_type"),
    ("upstream timeout: 503", "not_json"),
    ('[{"ts": 1}]', "not_object"),
    ('{"sessionId": "abc"}', "bad_type"),
    ('{"sessionId": 1.5}', "bad_type"),
    ('{"sessionId": 2147483648}', "bad_type"),
    ('{"sessionId": true}', "bad_type"),
    ('{"artist": {"a": 1}}', "bad_type"),
    ('{"level": "premium-tier"}', "too_long"),
    ('{"gender": "éééééé"}', "too_long"),
    ("   ", "empty"),
]


def test_each_reason(spark):
    paths = [f"$['{n if n != 'iteminSession' else 'itemInSession'}']" for n in STG_EVENTS.names]
    lines = spark.createDataFrame(
        [("f.json", i + 1, text) for i, (text, _) in enumerate(ODD_LINES)],
        "path string, line_no int, text string")
    parsed = raw_json.with_reasons(raw_json.parse_event_lines(lines, paths), "text")
    got = {r["line_no"]: r["outcome"] for r in parsed.collect()}
    assert got == {i + 1: expected for i, (_, expected) in enumerate(ODD_LINES)}
    assert parsed.where("(text IS NULL) <> (outcome IN ('good', 'empty'))").count() == 0
    large = parsed.where("ts = 10000000000").first()
    assert large["registration"] == 1540919166796
    good = parsed.where("outcome = 'good'").orderBy("line_no").first()
    assert (good["sessionId"], good["iteminSession"], good["registration"], good["length"]) == (
        12, 1, 1540000000000, 2.5)


def test_coordinates_stay_as_written(spark):
    """Made-up song files that name a coordinate more than once, or in odd places."""
    bodies = [('{"old": {"artist_latitude": 26.1896}, "artist_latitude": 26.18960}', "26.18960"),
              ('{"artist_latitude":1.5,"artist_latitude" : -2.500 }', "-2.500"),
              ('{"artist_latitude": 7.10, "x": [{"artist_latitude": 7.1}]}', "7.10"),
              ('{"title": "\\"artist_latitude\\": 3.0,", "artist_latitude": 1E2}', "1E2"),
              ('{"artist_latitude": " 4.0 "}', " 4.0 "), ('{"artist_latitude": null}', None),
              ('{"old": {"artist_latitude": 5.0}}', None), ('{"artist_latitude": 01.0}', "bad"),
              ('{"artist_latitude": [1.0]}', "bad")]
    files = spark.createDataFrame([(str(i), body) for i, (body, _) in enumerate(bodies)],
                                  "path string, body string")
    rows = {int(r["path"]): r for r in raw_json.parse_song_files(files).collect()}
    for i, (_, expected) in enumerate(bodies):
        if expected == "bad":
            assert rows[i]["outcome"] != "good"
        else:
            assert (rows[i]["outcome"], rows[i]["artist_latitude"]) == ("good", expected)


def test_path_list_length_is_checked_before_reading(spark):
    with pytest.raises(ValueError):
        raw_json.check_path_list(["$['artist']"] * 17)


def test_zero_tolerance_fails_and_leaves_staging_unchanged(spark, small, scratch):
    lines, paths, _ = jobs.raw_inputs(spark, small)
    warehouse = Warehouse(spark, scratch)
    loading.reset_warehouse(warehouse)
    with pytest.raises(loading.LoadError):
        loading.load_events(warehouse, lines, paths, max_errors=0)
    assert warehouse.read("stg_events").count() == 0


def test_event_files_round_trip_through_a_folder(spark, small, scratch):
    lines = pq.read_table(os.path.join(small, "event_json_lines.parquet")).to_pylist()
    by_file = {}
    for line in lines:
        by_file.setdefault(line["path"], []).append(line)
    for path, rows in by_file.items():
        target = os.path.join(scratch, "in", path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", encoding="utf-8") as out:
            out.write("\n".join(r["text"] for r in sorted(rows, key=lambda r: r["line_no"])))
            out.write("\n")
    read = files.event_lines_from_folder(spark, os.path.join(scratch, "in"))
    prefix = "file:" + os.path.join(scratch, "in") + "/"
    got = [(p.removeprefix(prefix), n, t) for p, n, t in rows_of(read)]
    assert_same_rows(got, [(r["path"], r["line_no"], r["text"]) for r in lines], "lines")


def test_song_files_round_trip_through_a_folder(spark, small, scratch):
    table = pq.read_table(os.path.join(small, "song_json_files.parquet")).to_pylist()
    for f in table:
        target = os.path.join(scratch, "in", f["path"])
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", encoding="utf-8") as out:
            out.write(f["body"])
    read = files.song_files_from_folder(spark, os.path.join(scratch, "in"))
    prefix = "file:" + os.path.join(scratch, "in") + "/"
    got = [(p.removeprefix(prefix), b) for p, b, _ in rows_of(read)]
    assert_same_rows(got, [(f["path"], f["body"]) for f in table], "files")
    staged = raw_json.good_rows(raw_json.parse_song_files(read.select("path", "body")),
                                read_table(spark, small, "song_catalog").schema)
    assert staged.count() == len(_expected_songs(small)[0])


def test_loads_from_folders_with_a_path_file(spark, small, scratch):
    lines = pq.read_table(os.path.join(small, "event_json_lines.parquet")).to_pylist()
    for path in {line["path"] for line in lines}:
        rows = sorted((r for r in lines if r["path"] == path), key=lambda r: r["line_no"])
        target = os.path.join(scratch, "logs", path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", encoding="utf-8") as out:
            out.write("\n".join(r["text"] for r in rows) + "\n")
    for f in pq.read_table(os.path.join(small, "song_json_files.parquet")).to_pylist():
        target = os.path.join(scratch, "songs", f["path"])
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", encoding="utf-8") as out:
            out.write(f["body"])
    paths = pq.read_table(os.path.join(small, "event_json_paths.parquet")).to_pylist()
    path_file = os.path.join(scratch, "paths.json")
    with open(path_file, "w", encoding="utf-8") as out:
        json.dump({"jsonpaths": [r["path"] for r in sorted(paths, key=lambda r: r["pos"])]}, out)
    warehouse = Warehouse(spark, os.path.join(scratch, "w"))
    loading.reset_warehouse(warehouse)
    events = loading.load_events_from_folder(warehouse, os.path.join(scratch, "logs"), path_file,
                                             max_errors=None)
    songs = loading.load_songs_from_folder(warehouse, os.path.join(scratch, "songs"),
                                           max_errors=None)
    good_events, bad_events = _expected_events(small)
    good_songs, bad_songs = _expected_songs(small)
    assert (events.rows_loaded, events.bad_inputs) == (len(good_events), len(bad_events))
    assert (songs.rows_loaded, songs.bad_inputs) == (len(good_songs), len(bad_songs))
    assert_same_rows(rows_of(warehouse.read("stg_events")), good_events, "events from folder")
