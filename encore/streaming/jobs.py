"""Streaming jobs.  Each takes a streaming DataFrame and output/checkpoint
folders, starts the query and returns it; ``run_until_drained`` processes
everything available and stops (``availableNow``), so the same code serves a
scheduled catch-up run and, with another trigger, a continuous job.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from encore import schemas
from encore.functions import time as tf
from encore.operators import keys, relational, star
from encore.session import materialize
from encore.sources import raw_json
from encore.streaming import sinks

LATENESS = "1 hour"
WINDOW = "5 minutes"
SESSION_GAP = "30 minutes"
DAY_MS = 24 * 60 * 60 * 1000
ID_STRIDE = 1 << 40


def event_time(ts: str = "ts") -> F.Column:
    """Event time for watermarks: an instant (watermarks reject zone-free timestamps)."""
    return F.timestamp_millis(F.col(ts))


def run_until_drained(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {query.name} failed: {query.exception()}")


# All stores of an executor share ``maxMemoryUsageMB``; the rest of the state stays on disk.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "200",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def state_on_disk(spark: SparkSession):
    """Streams started inside keep their state in RocksDB; a stream copies the settings at its start."""
    old = {key: spark.conf.get(key, None) for key in STATE_ON_DISK}
    for key, value in STATE_ON_DISK.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in old.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _start(df: DataFrame, checkpoint: str, name: str, writer=None, mode: str = "append",
           sink: str | None = None, available_now: bool = True) -> StreamingQuery:
    out = df.writeStream.queryName(name).option("checkpointLocation", checkpoint)
    out = out.outputMode(mode)
    out = out.trigger(availableNow=True) if available_now else out
    if writer is not None:
        return out.foreachBatch(writer).start()
    return out.format("parquet").start(sink)


def stage_events(lines: DataFrame, json_paths: Sequence[str], staged: str, quarantine: str,
                 checkpoint: str, **kw) -> StreamingQuery:
    """Stage raw log lines continuously: good rows to ``staged``, bad lines (with path,
    line number and reason) to ``quarantine``, each micro-batch exactly once."""
    paths = raw_json.check_path_list(json_paths)

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = materialize(raw_json.parse_event_lines(batch, paths))
        result = raw_json.with_reasons(parsed, "text")
        sinks.write_batch(raw_json.good_rows(result, schemas.STG_EVENTS), staged, batch_id)
        sinks.write_batch(raw_json.bad_rows(result).select(
            "path", "line_no", F.col("outcome").alias("reason"), "text"), quarantine, batch_id)

    return _start(lines, checkpoint, "stage_events", write, **kw)


def songplays(events: DataFrame, catalog: DataFrame, sink: str, checkpoint: str,
              **kw) -> StreamingQuery:
    """Song-play fact rows from the event stream joined to the static catalogue.

    Ids are ``batch_id * 2**40`` plus a dense number within the batch: unique
    across batches and the same when a batch is replayed after a restart.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = star.songplay_rows(batch, catalog)
        numbered = keys.with_dense_id(rows, "songplay_id", start=batch_id * ID_STRIDE + 1)
        sinks.write_batch(numbered, sink, batch_id)

    return _start(events, checkpoint, "songplays", write, **kw)


def plays_per_window(events: DataFrame, sink: str, checkpoint: str, **kw) -> StreamingQuery:
    """Plays per five-minute event-time window with one hour of allowed lateness.

    Runs in update mode: every micro-batch writes the new counts of the windows
    it changed, and ``window_counts`` keeps the latest count per window, so
    windows still open at the end are reported too.
    """
    plays = (relational.filter_plays(events).where(F.col("ts").isNotNull())
             .withColumn("_et", event_time()).withWatermark("_et", LATENESS))
    counts = plays.groupBy(F.window("_et", WINDOW).alias("w")).agg(
        F.count(F.lit(1)).alias("plays"))
    shaped = counts.select(
        tf.epoch_ms_to_timestamp(F.unix_millis(F.col("w.start"))).alias("window_start"),
        tf.epoch_ms_to_timestamp(F.unix_millis(F.col("w.end"))).alias("window_end"), "plays")
    return _start(shaped, checkpoint, "plays_per_window", sinks.batch_writer(sink),
                  mode="update", **kw)


def window_counts(spark: SparkSession, sink: str) -> DataFrame:
    """Latest count per window over all committed micro-batches."""
    rows = sinks.numbered_batches(spark, sink)
    latest = relational.latest_per_key(rows, "window_start", [sinks.BATCH_COL])
    return latest.select("window_start", "window_end", "plays")


def dedupe_events(events: DataFrame, sink: str, checkpoint: str, **kw) -> StreamingQuery:
    """Drop repeated deliveries within one day of event time; NULL-ts rows pass through.

    Copies within a micro-batch collapse, and the rest is compared with what earlier batches
    stored.  Copies have the same event time, so only stored rows of the day before the latest
    event need to be read.  A row that arrives later than that is kept: it may be new, and it
    is stored at most as often as it arrives.
    """
    columns = list(schemas.STG_EVENTS.names)

    def fresh(batch: DataFrame, batch_id: int) -> DataFrame:
        rows = batch.where(F.col("ts").isNotNull()).distinct()
        stored = sinks.numbered_batches(batch.sparkSession, sink)
        if stored is not None:
            stored = stored.where(F.col(sinks.BATCH_COL) < batch_id)
            latest = stored.agg(F.max("ts")).first()[0]
            if latest is not None:
                recent = stored.where(F.col("ts") >= latest - DAY_MS).select(columns).alias("old")
                same = [F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in columns]
                rows = rows.alias("new").join(recent, same, "left_anti")
        return rows.select(columns).unionByName(batch.where(F.col("ts").isNull()).select(columns))

    return _start(events, checkpoint, "dedupe_events", sinks.batch_writer(sink, fresh), **kw)


def session_summaries(events: DataFrame, sink: str, checkpoint: str, **kw) -> StreamingQuery:
    """Per-session summaries, emitted once the watermark passes 30 idle minutes.

    Repeated deliveries are dropped first by a deduplication keyed on the whole
    row and bounded by the watermark; a session window then keeps only counters
    per session, so state does not grow with a session's length.  The state is
    kept on disk: a catch-up run may take the whole log as one micro-batch.
    """
    rows = (events.where(F.col("ts").isNotNull() & F.col("sessionId").isNotNull())
            .withColumn("_et", event_time()).withWatermark("_et", LATENESS)
            .dropDuplicatesWithinWatermark(list(schemas.STG_EVENTS.names)))
    summaries = rows.groupBy("sessionId", F.session_window("_et", SESSION_GAP)).agg(
        F.max("userId").alias("user_id"), F.count(F.lit(1)).alias("events"),
        F.count_if(F.coalesce(F.col("page") == relational.PLAY_PAGE, F.lit(False))).alias("plays"),
        F.min("ts").alias("started_ms"), F.max("ts").alias("ended_ms"))
    shaped = summaries.select(
        "sessionId", "user_id", "events", "plays",
        tf.epoch_ms_to_timestamp("started_ms").alias("started"),
        tf.epoch_ms_to_timestamp("ended_ms").alias("ended"),
        ((F.col("ended_ms") - F.col("started_ms")) / F.lit(1000.0)).alias("duration_seconds"))
    with state_on_disk(events.sparkSession):
        return _start(shaped, checkpoint, "session_summary", sink=sink, **kw)


USER_ORDER = ["ts", "sessionId", "iteminSession"]


def latest_user_rows(events: DataFrame) -> DataFrame:
    known = F.col("userId").isNotNull() & (F.col("userId") != "")
    rows = events.where(F.col("ts").isNotNull() & known).select(
        F.col("userId").alias("user_id"), "ts", "sessionId", "iteminSession",
        F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"),
        "gender", "level")
    return relational.latest_per_key(rows, "user_id", USER_ORDER)


def users_latest(events: DataFrame, sink: str, checkpoint: str, **kw) -> StreamingQuery:
    """Keep the one-row-per-listener table current: each micro-batch stores the latest rows of
    the listeners it names, and ``current_users`` merges them, so no batch rewrites the others."""
    return _start(events, checkpoint, "users_latest",
                  sinks.batch_writer(sink, lambda batch, _: latest_user_rows(batch)), **kw)


def current_users(spark: SparkSession, sink: str) -> DataFrame:
    """The latest row of each listener (hidden ordering columns kept)."""
    return relational.latest_per_key(sinks.read_batches(spark, sink), "user_id", USER_ORDER)


def users_view(rows: DataFrame) -> DataFrame:
    return rows.select("user_id", "first_name", "last_name", "gender", "level",
                       tf.epoch_ms_to_timestamp("ts").alias("last_seen"))


def upgrades_after_adverts(events: DataFrame, sink: str, checkpoint: str, **kw) -> StreamingQuery:
    """Each upgrade to paid with every advert that its listener was shown in the day before:
    (user_id, advert_at, upgrade_at), each pair once.

    Both sides drop repeated deliveries and keep their rows only as long as a row at most an
    hour late can still meet them: adverts for a day, upgrades for that hour.  A pair is written
    as soon as both of its rows have come, in whichever order.
    """
    known = F.col("userId").isNotNull() & (F.col("userId") != "") & F.col("ts").isNotNull()

    def shown(page: str, name: str) -> DataFrame:
        rows = events.where(known & (F.col("page") == page)).select(
            F.col("userId").alias(f"{name}_user"), F.col("ts").alias(f"{name}_ms"),
            event_time().alias(f"{name}_time"))
        return rows.withWatermark(f"{name}_time", LATENESS).dropDuplicatesWithinWatermark(
            [f"{name}_user", f"{name}_ms"])

    # An advert is of the upgrade's day or of the day before.  With the day in the key, a listener
    # with very many adverts is dealt over tasks, and an upgrade only meets those of two days.
    day = F.floor(F.col("upgrade_ms") / DAY_MS)
    adverts = shown("Roll Advert", "advert").withColumn("advert_day", F.floor(F.col("advert_ms") / DAY_MS))
    upgrades = shown("Submit Upgrade", "upgrade").withColumn("upgrade_day", F.explode(F.array(day, day - 1)))
    pairs = adverts.join(upgrades, (F.col("advert_user") == F.col("upgrade_user"))
                         & (F.col("advert_day") == F.col("upgrade_day"))
                         & (F.col("advert_time") < F.col("upgrade_time"))
                         & (F.col("advert_time") >= F.col("upgrade_time") - F.expr("INTERVAL 1 DAY")))
    shaped = pairs.select(F.col("advert_user").alias("user_id"),
                          tf.epoch_ms_to_timestamp("advert_ms").alias("advert_at"),
                          tf.epoch_ms_to_timestamp("upgrade_ms").alias("upgrade_at"))
    return _start(shaped, checkpoint, "upgrades_after_adverts", sinks.batch_writer(sink), **kw)
