"""Loading and refreshing the warehouse: stage raw inputs, build the star.

The flow matches a classic warehouse load: reset the tables, bulk-load both
raw feeds into staging (events first, then songs), save the distinct event
times, then fill the time, user, song and artist dimensions and the song-play
fact.  Every step is a Spark job over DataFrames; the warehouse is a folder
of Parquet tables (``sources.tables.Warehouse``).

Each raw input is parsed exactly once: the parse result is written to the
shared checkpoint folder, and counts, the tolerance check, the staging append
and the quarantine all read that stored result.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore import schemas
from encore.functions import time as tf
from encore.operators import checks, layout, star
from encore.schemas import TableSpec
from encore.session import materialize, scratch_folder
from encore.sources import files as raw_files
from encore.sources import raw_json
from encore.sources.tables import Warehouse, conform

QUARANTINE = "quarantine"


class LoadError(RuntimeError):
    """A load met more bad inputs than its tolerance allows; staging is unchanged."""


@dataclass(frozen=True)
class LoadResult:
    table_name: str
    rows_loaded: int
    bad_inputs: int


def parse_once(spark: SparkSession, parsed: DataFrame, name: str) -> DataFrame:
    """Store a parse result in the shared scratch folder and read it back.

    Everything downstream (counts, staging append, quarantine) reads the stored
    result, so the JSON is parsed once and an executor loss costs no re-parse.
    """
    stored = scratch_folder(spark, f"parse-{name}")
    parsed.write.parquet(stored)
    return spark.read.parquet(stored)


def quarantine_rows(warehouse: Warehouse, stored: DataFrame, table: str, text_col: str,
                    line_col: str | None) -> None:
    """Append the bad inputs of a stored parse to the quarantine table, text included.

    Reasons of unparsable inputs are resolved here, for the bad rows only.
    """
    line_no = F.col(line_col) if line_col else F.lit(None).cast("int")
    bad = raw_json.with_reasons(raw_json.bad_rows(stored), text_col)
    warehouse.append_partition(bad.select(
        F.lit(table).alias("table_name"), "path", line_no.alias("line_no"),
        F.col("outcome").alias("reason"), F.col(text_col).alias("text")),
        QUARANTINE, "table_name", table)


def outcome_counts(stored: DataFrame) -> tuple[int, int]:
    """(good inputs, bad inputs) of a stored parse; empty inputs count in neither."""
    row = stored.agg(F.count_if(F.col("outcome") == raw_json.GOOD).alias("good"),
                     F.count_if(~F.col("outcome").isin(raw_json.GOOD, raw_json.EMPTY))
                     .alias("bad")).first()
    return int(row["good"]), int(row["bad"])


def _stage(warehouse: Warehouse, parsed: DataFrame, spec: TableSpec, text_col: str,
           max_errors: int | None, line_col: str | None) -> LoadResult:
    stored = parse_once(warehouse.spark, parsed, spec.name)
    good, bad = outcome_counts(stored)
    if max_errors is not None and bad > max_errors:
        sample = raw_json.bad_rows(stored).select("path").limit(5).collect()
        raise LoadError(f"{spec.name}: {bad} bad inputs exceed tolerance {max_errors}, "
                        f"for example in {[r[0] for r in sample]}; staging unchanged")
    warehouse.append(raw_json.good_rows(stored, spec.schema), spec.name)
    quarantine_rows(warehouse, stored, spec.name, text_col, line_col)
    return LoadResult(spec.name, good, bad)


def load_events(warehouse: Warehouse, lines: DataFrame, json_paths: Sequence[str],
                max_errors: int | None = 0) -> LoadResult:
    """Append the good lines of (path, line_no, text) to ``stg_events``.

    ``json_paths`` maps the n-th JSON path to the n-th staging column and is
    checked before anything is read.  With ``max_errors`` bad lines or fewer
    (``None``: any number) good rows are appended and bad lines quarantined
    with path, line number, reason and text; otherwise ``LoadError`` is raised
    and staging is left unchanged.
    """
    paths = raw_json.check_path_list(json_paths)
    parsed = raw_json.parse_event_lines(lines, paths)
    return _stage(warehouse, parsed, schemas.STAGING_EVENTS, "text", max_errors, "line_no")


def load_songs(warehouse: Warehouse, files: DataFrame, max_errors: int | None = 0) -> LoadResult:
    """Append the good files of (path, body) to ``stg_songs``; see ``load_events``."""
    parsed = raw_json.parse_song_files(files)
    return _stage(warehouse, parsed, schemas.STAGING_SONGS, "body", max_errors, None)


def create_tables(warehouse: Warehouse, specs: Sequence[TableSpec]) -> None:
    """Create each table empty with its declared schema (staging, dimensions, then fact)."""
    for spec in specs:
        warehouse.create(spec)


def drop_tables(warehouse: Warehouse, names: Sequence[str]) -> None:
    """Drop the named tables from the warehouse (fact first); missing ones are ignored."""
    for name in names:
        warehouse.drop(name)


def load_events_from_folder(warehouse: Warehouse, prefix: str, json_paths: Sequence[str] | str,
                            max_errors: int | None = 0) -> LoadResult:
    """``load_events`` over every file below ``prefix``; ``json_paths`` is the list
    itself or the path of a jsonpaths file."""
    if isinstance(json_paths, str):
        json_paths = raw_json.read_path_file(warehouse.spark, json_paths)
    lines = raw_files.event_lines_from_folder(warehouse.spark, prefix)
    return load_events(warehouse, lines, json_paths, max_errors)


def load_songs_from_folder(warehouse: Warehouse, prefix: str,
                           max_errors: int | None = 0) -> LoadResult:
    """``load_songs`` over every file below ``prefix``, each file one JSON document."""
    songs = raw_files.song_files_from_folder(warehouse.spark, prefix)
    return load_songs(warehouse, songs.select("path", "body"), max_errors)


def schemas_in_reset() -> list[str]:
    """Names of the tables a reset creates (event_times is created by the build)."""
    return [spec.name for spec in schemas.WAREHOUSE_TABLES
            if spec.name != schemas.EVENT_TIMES_TABLE.name]


def reset_warehouse(warehouse: Warehouse) -> None:
    """Drop every table and recreate them empty; event_times is only dropped, since
    the build creates it from its query."""
    with warehouse.batch():
        drop_tables(warehouse, [spec.name for spec in reversed(schemas.WAREHOUSE_TABLES)])
        warehouse.reset()
        create_tables(warehouse, [spec for spec in schemas.WAREHOUSE_TABLES
                                  if spec.name != schemas.EVENT_TIMES_TABLE.name]
                      + [schemas.TableSpec(QUARANTINE, schemas.QUARANTINE)])


def stage_sources(warehouse: Warehouse, lines: DataFrame, json_paths: Sequence[str],
                  files: DataFrame, max_errors: int | None = 0) -> list[LoadResult]:
    """Load events, then songs.  With a tolerance, the first failing load stops the run."""
    return [load_events(warehouse, lines, json_paths, max_errors),
            load_songs(warehouse, files, max_errors)]


def _store(warehouse: Warehouse, spec: TableSpec, rows: DataFrame, quarantine: bool) -> int:
    """Check, lay out and append one star table; returns the rows written.  Errors name it.

    Rows breaking NOT NULL or a byte width are quarantined (or fail the write
    inside the write job when ``quarantine`` is False).
    """
    try:
        stored = conform(rows, spec.schema)
        if quarantine:
            # Materialised once: both the accepted and the quarantined rows read it.
            stored = materialize(stored)
            ok, rejected = checks.split_violations(stored, spec)
            warehouse.append_partition(rejected.select(
                F.lit(spec.name).alias("table_name"), F.lit(None).cast("string").alias("path"),
                F.lit(None).cast("int").alias("line_no"), "reason",
                F.to_json(F.struct(*[F.col(c) for c in spec.schema.names])).alias("text")),
                QUARANTINE, "table_name", spec.name)
        else:
            ok = checks.enforce(stored, spec)
        warehouse.append(layout.lay_out(ok, spec), spec.name)
        return warehouse.count(spec.name)
    except Exception as err:
        raise RuntimeError(f"write of table {spec.name} failed: {err}") from err


def build_star(warehouse: Warehouse, quarantine: bool = True,
               written: list[str] | None = None) -> list[tuple[str, int]]:
    """Build event_times, then times, users, songs, artists and songplays from staging.

    The names of tables go into ``written`` as they are finished, whatever becomes of the rest.

    ``event_times`` is created as a new table and fails if it exists, so a
    second build without a reset stops before touching the star.
    """
    events = warehouse.read(schemas.STAGING_EVENTS.name, schemas.STG_EVENTS)
    catalog = warehouse.read(schemas.STAGING_SONGS.name, schemas.STG_SONGS)
    written = [] if written is None else written
    warehouse.create_as(star.event_times(events), schemas.EVENT_TIMES_TABLE.name)
    written.append(schemas.EVENT_TIMES_TABLE.name)
    times = warehouse.read(schemas.EVENT_TIMES_TABLE.name, schemas.EVENT_TIMES)

    report = [(schemas.EVENT_TIMES_TABLE.name, warehouse.count(schemas.EVENT_TIMES_TABLE.name))]
    time_rows = times.select(F.col("time").alias("start_time"), *tf.calendar_parts("time"))
    time_rows = time_rows.select(tf.timestamp_text("start_time").alias("start_time"),
                                 *[F.col(c).cast("string").alias(c) for c in
                                   ("hour", "day", "week", "month", "year", "weekday")])
    builds = [
        (schemas.TIMES_TABLE, time_rows),
        (schemas.USERS_TABLE, star.users_candidates(events)),
        (schemas.SONGS_TABLE, star.songs_candidates(catalog)),
        (schemas.ARTISTS_TABLE, star.artists_candidates(catalog)),
        (schemas.SONGPLAYS_TABLE, star.songplays(events, catalog)
         .withColumn("start_time", tf.timestamp_text("start_time"))),
    ]
    # The five tables read only staging, never each other, so their jobs are
    # submitted together and share the cluster; failures surface in table order.
    with ThreadPoolExecutor(max_workers=len(builds)) as pool:
        futures = [(spec.name, pool.submit(_store, warehouse, spec, rows, quarantine))
                   for spec, rows in builds]
        for name, future in futures:
            if future.exception() is None:
                written.append(name)
        for name, future in futures:
            report.append((name, future.result()))
    return report


REFRESH_STATUS = "refresh_status"


def full_refresh(warehouse: Warehouse, lines: DataFrame, json_paths: Sequence[str],
                 files: DataFrame, max_errors: int | None = 0) -> list[tuple[str, str, int]]:
    """Reset, stage both raw inputs and build the star; (table, status, rows) per table.

    Repeatable: a rerun, also after a failure, starts from an empty warehouse
    and numbers the fact identically.  The new tables take the place of the old
    ones together, once all are built: after a failure or a stop at any step the
    warehouse has the tables of the last good refresh.  The ``refresh_status``
    table beside them then records each table of the failed run as ``ok`` or
    ``failed``, and the error names the step and the table.
    """
    names = [spec.name for spec in schemas.WAREHOUSE_TABLES]
    completed: list[str] = []
    step = "reset"
    try:
        with warehouse.batch():
            reset_warehouse(warehouse)
            step = schemas.STAGING_EVENTS.name
            load_events(warehouse, lines, json_paths, max_errors)
            completed.append(step)
            step = schemas.STAGING_SONGS.name
            load_songs(warehouse, files, max_errors)
            completed.append(step)
            step = "star"
            build_star(warehouse, written=completed)
    except Exception as err:
        _record_status(warehouse, [(n, "ok" if n in completed else "failed", 0) for n in names])
        raise RuntimeError(f"full refresh failed at {step}: {err}") from err
    counts = {r["table_name"]: r["row_count"] for r in table_counts(warehouse, names).collect()}
    return [(name, "ok", int(counts[name])) for name in names]


def _record_status(warehouse: Warehouse, status: Sequence[tuple[str, str, int]]) -> None:
    frame = warehouse.spark.createDataFrame(
        list(status), "table_name string, status string, row_count bigint")
    warehouse.replace(frame, REFRESH_STATUS)


SOURCE_FILE = "_source_file"
SOURCE_LINE = "_source_line"


_STAGED_FROM = T.StructType([*schemas.STG_EVENTS.fields, T.StructField(SOURCE_FILE, T.StringType()),
                             T.StructField(SOURCE_LINE, T.IntegerType())])


def _missing_lines(rows: DataFrame, stored: DataFrame, path: str, line: str) -> DataFrame:
    """``rows`` (path, line_no, ...) whose line ``stored`` doesn't hold yet."""
    held = stored.select(F.col(path).alias("path"), F.col(line).alias("line_no"))
    return rows.join(held, ["path", "line_no"], "left_anti")


def ingest_new_files(warehouse: Warehouse, lines: DataFrame, json_paths: Sequence[str],
                     ledger: str, already: Sequence[str] = ()) -> DataFrame:
    """Stage only the log files not ingested before, and record them in ``ledger``.

    A file counts as ingested when the ledger lists it or ``already`` names it; the ledger is
    written last.  Staged and quarantined rows carry the file and line they come from, so
    after a stop at any point the next run adds just the lines that are missing: each line is
    staged or quarantined exactly once.  Returns (path, lines_staged, lines_bad) per newly
    ingested file.
    """
    spark = warehouse.spark
    stg = schemas.STAGING_EVENTS.name
    done = spark.createDataFrame([(p,) for p in already], "path string")
    if warehouse.exists(ledger):
        done = done.unionByName(warehouse.read(ledger).select("path"))
    new_lines = lines.join(done.distinct(), "path", "left_anti")
    paths = raw_json.check_path_list(json_paths)
    result = parse_once(spark, raw_json.parse_event_lines(new_lines, paths), stg)
    good = _missing_lines(result.where(F.col("outcome") == raw_json.GOOD),
                          warehouse.read(stg, _STAGED_FROM), SOURCE_FILE, SOURCE_LINE)
    warehouse.append(good.select(*schemas.STG_EVENTS.names, F.col("path").alias(SOURCE_FILE),
                                 F.col("line_no").alias(SOURCE_LINE)), stg)
    known = warehouse.read(QUARANTINE).where(F.col("table_name") == stg)
    quarantine_rows(warehouse, _missing_lines(result, known, "path", "line_no"), stg, "text",
                    "line_no")
    report = result.groupBy("path").agg(
        F.count_if(F.col("outcome") == raw_json.GOOD).alias("lines_staged"),
        F.count_if(~F.col("outcome").isin(raw_json.GOOD, raw_json.EMPTY)).alias("lines_bad"))
    warehouse.append(report, ledger)
    return warehouse.read(ledger).join(report.select("path"), "path", "left_semi")


def table_counts(warehouse: Warehouse, names: Sequence[str] | None = None) -> DataFrame:
    """Row count of every warehouse table, reading each whole; a missing table fails the job."""
    spark = warehouse.spark
    names = names or [spec.name for spec in schemas.WAREHOUSE_TABLES]
    counts = []
    for name in names:
        try:
            counts.append(warehouse.read(name).agg(F.count(F.lit(1)).alias("row_count"))
                          .select(F.lit(name).alias("table_name"), "row_count"))
        except Exception as err:
            raise RuntimeError(f"table {name} is missing or unreadable: {err}") from err
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def publish(warehouse: Warehouse, schema: str) -> None:
    """Make the warehouse's tables selectable in SQL as ``schema.table``.

    Each name points at a folder that is complete by now, and moving it to a newer one is a
    single change in the catalogue: readers see a table's old rows or its new ones.  Call it
    after a refresh has succeeded; after a failed one the names keep the old tables.
    """
    spark = warehouse.spark
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{schema}`")
    for spec in schemas.WAREHOUSE_TABLES:
        name, path = f"`{schema}`.`{spec.name}`", warehouse.path(spec.name)
        if spark.catalog.tableExists(name):
            location = path.replace("'", "\\'")
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
            spark.catalog.refreshTable(name)
        else:
            spark.catalog.createTable(name, path, source="parquet", schema=spec.schema)


def describe_schema(spark: SparkSession, schema: str) -> DataFrame:
    """Each column of the published tables as SQL finds it: table_name, position, column_name,
    type and the number of values that aren't NULL."""
    out = None
    for spec in schemas.WAREHOUSE_TABLES:
        table = spark.table(f"`{schema}`.`{spec.name}`")
        columns = F.array(*[F.struct(
            F.lit(i).alias("position"), F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("type"), F.col(f"c{i}").alias("filled"))
            for i, f in enumerate(table.schema.fields, 1)])
        counts = table.agg(*[F.count(F.col(f"`{f.name}`")).alias(f"c{i}")
                             for i, f in enumerate(table.schema.fields, 1)])
        rows = counts.select(F.lit(spec.name).alias("table_name"), F.inline(columns))
        out = rows if out is None else out.unionByName(rows)
    return out


def report_frame(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """A small report (one row per table) as a DataFrame."""
    return spark.createDataFrame(list(rows), schema)
