"""Incremental jobs: a new activity-log batch (the folder's raw log lines, staged)
merged into tables first built from the folder's staged tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore import loading, schemas
from encore.functions import time as tf
from encore.operators import activity, clustering, layout, merge, relational, song_totals, star
from encore.plans.warehouse import UNLIMITED, new_warehouse, raw_inputs
from encore.session import materialize, scratch_folder
from encore.sources import raw_json
from encore.sources.tables import Warehouse, read_table

FACT = "songplays"
USERS_LATEST = "users_latest"
SONGS_LATEST = "songs_latest"
TIMES = "times"
LEDGER = "ingested_files"
# Rows of a rewritten fact file: some hundred megabytes.
ROWS_PER_FILE = 5_000_000


def _batch(warehouse: Warehouse, spark: SparkSession, folder: str) -> DataFrame:
    """Stage the folder's raw log lines into the warehouse; the staged batch."""
    lines, paths, _ = raw_inputs(spark, folder)
    loading.load_events(warehouse, lines, paths, UNLIMITED)
    return warehouse.read(schemas.STAGING_EVENTS.name, schemas.STG_EVENTS)


def batch_key(lines: DataFrame) -> str:
    """A stable id of a batch from its distinct file paths: an order-free digest
    (XOR of path hashes and their count), aggregated map-side."""
    row = lines.select("path").distinct().agg(
        F.bit_xor(F.xxhash64("path")).alias("x"), F.count(F.lit(1)).alias("n")).first()
    return f"{(row['x'] or 0) & 0xFFFFFFFFFFFFFFFF:016x}-{row['n']}"


def append_songplays_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Append a new batch's song plays to the stored fact, continuing the ids."""
    events = read_table(spark, folder, "listen_events")
    catalog = read_table(spark, folder, "song_catalog")
    warehouse = new_warehouse(spark)
    merge.append_with_ids(warehouse, FACT, star.songplay_rows(events, catalog), "songplay_id",
                          "initial")
    batch = _batch(warehouse, spark, folder)
    lines = read_table(spark, folder, "event_json_lines")
    return merge.append_with_ids(warehouse, FACT, star.songplay_rows(batch, catalog),
                                 "songplay_id", batch_key(lines))


_USER_ORDER = ["ts", "sessionId", "iteminSession"]


def _latest_users_rows(events: DataFrame) -> DataFrame:
    return events.where(F.col("ts").isNotNull() & activity.known_listener()).select(
        F.col("userId").alias("user_id"), "ts", "sessionId", "iteminSession",
        F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"),
        "gender", "level")


def users_table_view(stored: DataFrame) -> DataFrame:
    return stored.select("user_id", "first_name", "last_name", "gender", "level",
                         tf.epoch_ms_to_timestamp("ts").alias("last_seen"))


def upsert_users_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Merge a new batch into the one-row-per-listener users table; the merged table."""
    warehouse = new_warehouse(spark)
    events = read_table(spark, folder, "listen_events")
    warehouse.replace(merge.latest_rows(_latest_users_rows(events), "user_id", _USER_ORDER),
                      USERS_LATEST)
    batch = merge.latest_rows(_latest_users_rows(_batch(warehouse, spark, folder)), "user_id",
                              _USER_ORDER)
    merged = merge.upsert_latest(warehouse.read(USERS_LATEST), batch, "user_id", _USER_ORDER)
    warehouse.replace(merged, USERS_LATEST)
    return users_table_view(warehouse.read(USERS_LATEST))


def upsert_songs_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """Merge newly delivered song files into the one-row-per-song table."""
    warehouse = new_warehouse(spark)
    catalog = read_table(spark, folder, "song_catalog")
    raw = read_table(spark, folder, "song_json_files")
    result = loading.parse_once(spark, raw_json.parse_song_files(raw.select("path", "body")),
                                "song_files")
    loading.quarantine_rows(warehouse, result, SONGS_LATEST, "body", None)
    good = result.where(F.col("outcome") == raw_json.GOOD).select("path", *schemas.STG_SONGS.names)
    files = good.join(raw.select("path", F.col("modified_at").cast("timestamp")), "path")
    warehouse.replace(merge.upsert_songs(catalog, files), SONGS_LATEST)
    return warehouse.read(SONGS_LATEST)


def merge_new_times(spark: SparkSession, folder: str) -> DataFrame:
    """Add to the stored time dimension only the batch seconds it lacks; the added rows."""
    warehouse = new_warehouse(spark)
    warehouse.replace(star.time_dimension(read_table(spark, folder, "listen_events")), TIMES)
    added = merge.new_times(warehouse.read(TIMES), _batch(warehouse, spark, folder))
    marker = warehouse.path(TIMES) + "-added"
    added.write.mode("errorifexists").parquet(marker)
    warehouse.append(spark.read.parquet(marker), TIMES)
    return spark.read.parquet(marker)


def export_star_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """Write the fact and the time dimension partitioned by year and month; rows per partition."""
    events = read_table(spark, folder, "listen_events")
    catalog = read_table(spark, folder, "song_catalog")
    warehouse = Warehouse(spark, scratch_folder(spark, "export"))
    reports = []
    for name, df in (("songplays", star.songplays(events, catalog)),
                     ("times", star.time_dimension(events))):
        path = warehouse.path(name)
        layout.write_partitioned_by_month(df, path)
        reports.append(spark.read.parquet(path).groupBy("year", "month").agg(
            F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.col("year").cast("int"),
            F.col("month").cast("int"), "row_count"))
    return reports[0].unionByName(reports[1])


def rewrite_fact_layout(spark: SparkSession, folder: str, files: int | None = None) -> DataFrame:
    """Rewrite the stored fact into ``files`` near-equal files sorted by start_time; by default
    as many as its rows fill."""
    events = read_table(spark, folder, "listen_events")
    catalog = read_table(spark, folder, "song_catalog")
    warehouse = new_warehouse(spark)
    warehouse.replace(star.songplays(events, catalog), FACT)
    stored = warehouse.read(FACT)
    files = files or max(1, -(-stored.count() // ROWS_PER_FILE))
    warehouse.replace(layout.exact_even_files(stored, files, "start_time", "songplay_id"), FACT)
    return warehouse.read(FACT)


def cluster_fact_for_lookups(spark: SparkSession, folder: str, files: int = 64) -> DataFrame:
    """Rewrite the stored fact so that looking up a time, a listener or a song reads part of its
    files; the stored rows with the number of their file."""
    warehouse = new_warehouse(spark)
    warehouse.replace(star.songplays(read_table(spark, folder, "listen_events"),
                                     read_table(spark, folder, "song_catalog")), FACT)
    warehouse.replace(clustering.clustered_files(
        warehouse.read(FACT), ["song_id", "user_id", "start_time"], "songplay_id", files), FACT)
    number = F.regexp_extract(F.col("_metadata.file_name"), r"part-(\d+)", 1).cast("int") + 1
    return warehouse.read(FACT).select("*", number.alias("file"))


def ingest_new_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stage only log files not ingested before (none, here); one row per new file."""
    lines, paths, _ = raw_inputs(spark, folder)
    warehouse = new_warehouse(spark)
    return loading.ingest_new_files(warehouse, lines, paths, LEDGER)


WAITING_PLAYS = "waiting_plays"
COMPLETED_PLAYS = "completed_plays"


def backfill_late_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Complete mobile plays that no catalogue row matched, once new song files name their song."""
    warehouse = new_warehouse(spark)
    plays = read_table(spark, folder, "mobile_plays")
    warehouse.replace(relational.unmatched(plays, read_table(spark, folder, "song_catalog")),
                      WAITING_PLAYS)
    files = read_table(spark, folder, "song_json_files").select("path", "body")
    result = loading.parse_once(spark, raw_json.parse_song_files(files), COMPLETED_PLAYS)
    loading.quarantine_rows(warehouse, result, schemas.STAGING_SONGS.name, "body", None)
    songs = raw_json.good_rows(result, schemas.STG_SONGS)
    return merge.complete_plays(warehouse, WAITING_PLAYS, COMPLETED_PLAYS, songs)


def refresh_song_totals(warehouse: Warehouse, log: DataFrame, catalog: DataFrame,
                        new_log: DataFrame, new_songs: DataFrame) -> None:
    """Store each song's daily totals over ``log`` as delivered, and then apply as changes the
    plays that only ``new_log`` has, the ``new_songs`` and the withdrawal of repeated rows."""
    stored = scratch_folder(warehouse.spark, "daily-plays")
    song_totals.daily_plays(relational.filter_plays(log),
                            relational.filter_plays(new_log)).write.parquet(stored)
    plays = warehouse.spark.read.parquet(stored)
    names = song_totals.song_names(catalog)
    late_names = materialize(song_totals.song_names(new_songs).subtract(names))
    changed = song_totals.changes(plays, names, late_names)
    sets = scratch_folder(warehouse.spark, "song-changes")
    changed.write.partitionBy("number").parquet(sets)
    changed = warehouse.spark.read.schema(changed.schema).parquet(sets)
    for number in range(4):
        song_totals.apply_changes(
            warehouse, number, changed.where(F.col("number") == str(number)).drop("number"))


def current_song_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Each song's daily plays and listeners, kept current as log lines and songs arrive and
    repeated deliveries are withdrawn."""
    warehouse = new_warehouse(spark)
    lines, paths, files = raw_inputs(spark, folder)
    loading.stage_sources(warehouse, lines, paths, files, UNLIMITED)
    refresh_song_totals(
        warehouse, read_table(spark, folder, "listen_events"), read_table(spark, folder, "song_catalog"),
        warehouse.read(schemas.STAGING_EVENTS.name, schemas.STG_EVENTS),
        warehouse.read(schemas.STAGING_SONGS.name, schemas.STG_SONGS))
    return warehouse.read(song_totals.TOTALS).select("song_id", "day", "plays", "listeners")
