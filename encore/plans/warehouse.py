"""Warehouse jobs: staging loads, quarantine, star builds, refreshes and checks.

Jobs that store tables open a new warehouse below the session's shared
checkpoint folder and return the stored result or the run's report.  Raw
inputs come from the input folder's tables ``event_json_lines`` (one row per
file line), ``event_json_paths`` (the JSON path list) and ``song_json_files``
(one row per file); ``sources.files`` reads the same shapes from real folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore import loading, schemas
from encore.operators import checks, merge, quality, star
from encore.session import materialize, scratch_folder
from encore.sources import raw_json
from encore.sources.tables import Warehouse, conform, read_table

UNLIMITED = None


def new_warehouse(spark: SparkSession) -> Warehouse:
    """An empty warehouse in a fresh folder below the shared checkpoint folder."""
    warehouse = Warehouse(spark, scratch_folder(spark, "warehouse"))
    loading.reset_warehouse(warehouse)
    return warehouse


def raw_inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, list[str], DataFrame]:
    lines = read_table(spark, folder, "event_json_lines").select("path", "line_no", "text")
    paths = raw_json.read_path_list(read_table(spark, folder, "event_json_paths"))
    files = read_table(spark, folder, "song_json_files").select("path", "body")
    return lines, paths, files


def staged_from_tables(spark: SparkSession, folder: str) -> Warehouse:
    """A warehouse whose staging tables hold the folder's already-staged tables."""
    warehouse = new_warehouse(spark)
    warehouse.append(conform(read_table(spark, folder, "listen_events"), schemas.STG_EVENTS),
                     schemas.STAGING_EVENTS.name)
    warehouse.append(conform(read_table(spark, folder, "song_catalog"), schemas.STG_SONGS),
                     schemas.STAGING_SONGS.name)
    return warehouse


def stage_events_json(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the raw activity-log lines (any number of bad lines tolerated); the staged rows."""
    lines, paths, _ = raw_inputs(spark, folder)
    warehouse = new_warehouse(spark)
    loading.load_events(warehouse, lines, paths, UNLIMITED)
    return warehouse.read(schemas.STAGING_EVENTS.name)


def quarantine_bad_event_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The raw activity-log lines that cannot be staged, with the reason."""
    lines, paths, _ = raw_inputs(spark, folder)
    warehouse = new_warehouse(spark)
    loading.load_events(warehouse, lines, paths, UNLIMITED)
    return (warehouse.read(loading.QUARANTINE)
            .where(F.col("table_name") == schemas.STAGING_EVENTS.name)
            .select("path", "line_no", "reason"))


def stage_songs_json(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the raw song files (any number of bad files tolerated); the staged rows."""
    _, _, files = raw_inputs(spark, folder)
    warehouse = new_warehouse(spark)
    loading.load_songs(warehouse, files, UNLIMITED)
    return warehouse.read(schemas.STAGING_SONGS.name)


def quarantine_bad_song_files(spark: SparkSession, folder: str) -> DataFrame:
    """The raw song files that cannot be staged, with the reason."""
    _, _, files = raw_inputs(spark, folder)
    warehouse = new_warehouse(spark)
    loading.load_songs(warehouse, files, UNLIMITED)
    return (warehouse.read(loading.QUARANTINE)
            .where(F.col("table_name") == schemas.STAGING_SONGS.name)
            .select("path", "reason"))


def song_delivery_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What each newly delivered song file would change in the catalogue."""
    _, _, files = raw_inputs(spark, folder)
    parsed = loading.parse_once(spark, raw_json.parse_song_files(files), "song_deliveries")
    good = parsed.where(F.col("outcome") == raw_json.GOOD)
    return quality.delivery_changes(good, read_table(spark, folder, "song_catalog"))


def stage_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Stage events then songs; rows loaded and bad inputs per staging table."""
    lines, paths, files = raw_inputs(spark, folder)
    results = loading.stage_sources(new_warehouse(spark), lines, paths, files, UNLIMITED)
    return loading.report_frame(
        spark, [(r.table_name, r.rows_loaded, r.bad_inputs) for r in results],
        "table_name string, rows_loaded bigint, bad_inputs bigint")


def build_star(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store the star from the staged tables; rows written per table."""
    report = loading.build_star(staged_from_tables(spark, folder))
    return loading.report_frame(spark, report, "table_name string, row_count bigint")


def etl_load_and_transform(spark: SparkSession, folder: str) -> DataFrame:
    """On a fresh warehouse: stage both raw inputs, build the star, count every table."""
    lines, paths, files = raw_inputs(spark, folder)
    warehouse = new_warehouse(spark)
    loading.stage_sources(warehouse, lines, paths, files, UNLIMITED)
    loading.build_star(warehouse)
    return loading.table_counts(warehouse)


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Reset, stage and build in one call; status and row count per table."""
    lines, paths, files = raw_inputs(spark, folder)
    warehouse = Warehouse(spark, scratch_folder(spark, "warehouse"))
    report = loading.full_refresh(warehouse, lines, paths, files, UNLIMITED)
    return loading.report_frame(spark, report,
                                "table_name string, status string, row_count bigint")


def verify_load(spark: SparkSession, folder: str) -> DataFrame:
    """Every warehouse table read whole after a build, with its row count."""
    warehouse = staged_from_tables(spark, folder)
    loading.build_star(warehouse)
    return loading.table_counts(warehouse)


def erase_cancelled_listeners(spark: SparkSession, folder: str, secret: str | None = None) -> DataFrame:
    """Remove the personal data of listeners who cancelled; the activity log that remains.

    ``secret`` keys the pseudonyms; by default it is random and forgotten afterwards.  The folders
    that the erasure replaced are left to the retention job (``merge.erase_cancelled`` names them).
    """
    warehouse = staged_from_tables(spark, folder)
    loading.build_star(warehouse)
    merge.erase_cancelled(warehouse, loading.QUARANTINE, secret)
    return warehouse.read(schemas.STAGING_EVENTS.name, schemas.STG_EVENTS)


PUBLISHED_SCHEMA = "music"


def publish_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Build the warehouse, publish its tables under one SQL schema and describe their columns."""
    warehouse = staged_from_tables(spark, folder)
    loading.build_star(warehouse)
    loading.publish(warehouse, PUBLISHED_SCHEMA)
    return loading.describe_schema(spark, PUBLISHED_SCHEMA)


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "listen_events"), read_table(spark, folder, "song_catalog")


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """NULL counts in every NOT NULL column of the star tables as built, before any write."""
    events, catalog = _inputs(spark, folder)
    times = star.event_times(events)
    unknown = times.where(F.col("time").isNull()).select(
        F.col("time").alias("start_time"),
        *[F.lit(None).cast("int").alias(c) for c in ("hour", "day", "week", "month", "year", "weekday")])
    # Ids are given to whatever rows there are, so they needn't be built to be counted.
    plays = star.songplay_rows(events, catalog).withColumn("songplay_id", F.lit(0))
    return checks.null_counts([
        (schemas.USERS_TABLE, star.users_candidates(events)),
        (schemas.SONGS_TABLE, star.songs_candidates(catalog)),
        (schemas.ARTISTS_TABLE, star.artists_candidates(catalog)),
        (schemas.SONGPLAYS_TABLE, plays),
        (schemas.TIMES_TABLE, star.time_dimension_from_times(times, "time").unionByName(unknown)),
    ])


def check_max_length(spark: SparkSession, folder: str) -> DataFrame:
    """Declared byte widths, longest values and values over the width, per checked column."""
    events, catalog = _inputs(spark, folder)
    return checks.width_report([
        (schemas.STAGING_EVENTS.name, schemas.STAGING_EVENTS.max_bytes, events),
        (schemas.USERS_TABLE.name, schemas.USERS_TABLE.max_bytes, star.users_dimension(events)),
        (schemas.SONGPLAYS_TABLE.name, schemas.SONGPLAYS_TABLE.max_bytes,
         star.songplay_rows(events, catalog)),
    ])


def audit_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """Primary-key values that occur more than once in each star table."""
    events, catalog = _inputs(spark, folder)
    return checks.audit_primary_key([
        ("users", "user_id", star.users_dimension(events)),
        ("songs", "song_id", star.songs_dimension(catalog)),
        ("artists", "artist_id", star.artists_dimension(catalog)),
        ("times", "start_time", star.time_dimension(events)),
        ("songplays", "songplay_id", star.songplays(events, catalog)),
    ])


AUDIT_PRIMARY_KEY_SQL = """
SELECT 'users' AS table_name, user_id AS key_value, count(*) AS occurrences
FROM (SELECT DISTINCT userId AS user_id, firstName, lastName, gender, level FROM listen_events
      WHERE userId IS NOT NULL) GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'songs', song_id, count(*)
FROM (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalog
      WHERE song_id IS NOT NULL) GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'artists', artist_id, count(*)
FROM (SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude
      FROM song_catalog WHERE artist_id IS NOT NULL) GROUP BY 2 HAVING count(*) > 1"""


def audit_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Song-play key values with no row in the matching dimension."""
    events, catalog = _inputs(spark, folder)
    fact = materialize(star.songplay_rows(events, catalog))
    return checks.audit_foreign_keys(fact, [
        ("start_time", star.time_dimension(events), "start_time"),
        ("user_id", star.users_dimension(events), "user_id"),
        ("song_id", star.songs_dimension(catalog), "song_id"),
        ("artist_id", star.artists_dimension(catalog), "artist_id"),
    ])
