"""Data-quality reports: repeated deliveries, late rows, catalogue conflicts and
plays that miss the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions import time as tf
from encore.operators import ordered, relational, star
from encore.operators.activity import exact_sum, listener_or_null

LATE_AFTER_MS = 3_600_000


def dedupe_events(events: DataFrame) -> DataFrame:
    """One copy of every distinct row over all columns (NULL equal to NULL)."""
    return relational.distinct_rows(events)


def duplicate_event_report(events: DataFrame) -> DataFrame:
    """Rows delivered two or more times, identified by their session position."""
    counts = events.groupBy(*events.columns).agg(F.count(F.lit(1)).alias("copies"))
    return counts.where(F.col("copies") >= 2).select(
        "sessionId", "iteminSession", "userId", "ts", "page", "copies")


def late_event_report(events_in_order: DataFrame, late_after_ms: int = LATE_AFTER_MS) -> DataFrame:
    """Rows whose ts is more than ``late_after_ms`` behind the greatest earlier ts.

    ``events_in_order`` carries the stored order as ``_file`` and ``_row``
    (see ``sources.tables.with_stored_order``).
    """
    seen = ordered.running_max_in_order(events_in_order, "ts", ["_file", "_row"], "seen_max")
    late = seen.where(F.col("ts").isNotNull() & (F.col("ts") < F.col("seen_max") - late_after_ms))
    return late.select("sessionId", "iteminSession", "userId", "ts",
                       (F.col("seen_max") - F.col("ts")).alias("lateness_ms"))


def artist_attribute_conflicts(catalog: DataFrame) -> DataFrame:
    """Artists recorded with more than one (name, location, latitude, longitude)."""
    variants = (catalog.where(F.col("artist_id").isNotNull())
                .select("artist_id", "artist_name", "artist_location", "artist_latitude",
                        "artist_longitude").distinct())
    return (variants.groupBy("artist_id").agg(
        F.count(F.lit(1)).alias("variants"),
        F.array_sort(F.collect_set("artist_name")).alias("names"),
        F.array_sort(F.collect_set("artist_location")).alias("locations"))
        .where(F.col("variants") >= 2))


def unmatched_plays(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Plays without an exact catalogue match, per played (artist, song, length)."""
    missing = relational.unmatched(relational.filter_plays(events), catalog)
    return missing.groupBy("artist", "song", "length").agg(
        F.count(F.lit(1)).alias("plays"), F.countDistinct(listener_or_null()).alias("listeners"))


def _normalised(c: str) -> F.Column:
    return F.lower(F.regexp_replace(F.col(c), r"(?U)^\s+|\s+$", ""))


def near_miss_plays(events: DataFrame, catalog: DataFrame, tolerance: float = 0.1) -> DataFrame:
    """Unmatched plays that match a catalogue row up to case, outer white space and
    a duration difference of at most ``tolerance`` seconds."""
    groups = unmatched_plays(events, catalog).select("artist", "song", "length", "plays")
    groups = groups.withColumn("_na", _normalised("artist")).withColumn("_ns", _normalised("song"))
    cat = (catalog.select("song_id", "artist_name", "title", "duration").distinct()
           .withColumn("_na", _normalised("artist_name")).withColumn("_ns", _normalised("title")))
    near = (groups.join(cat, ["_na", "_ns"])
            .where(F.abs(F.col("length") - F.col("duration")) <= tolerance))
    return near.groupBy("artist", "song", "length", "song_id").agg(
        F.max("artist_name").alias("artist_name"), F.max("title").alias("title"),
        F.max("duration").alias("duration"), F.max("plays").alias("plays"))


def unmatched_play_trend(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Unmatched plays per UTC day and artist: logging errors (something missing, or a catalogue
    song is near) and catalogue gaps."""
    plays = relational.filter_plays(events).where(F.col("ts").isNotNull())
    missing = (relational.unmatched(plays, catalog)
               .groupBy(tf.utc_date("ts").alias("day"), "artist", "song", "length")
               .agg(F.count(F.lit(1)).alias("plays")))
    near = near_miss_plays(plays, catalog).select("artist", "song", "length").distinct().withColumn(
        "_near", F.lit(True))
    flagged = missing.join(near, ["artist", "song", "length"], "left")
    error = (F.col("_near").isNotNull() | F.col("artist").isNull() | F.col("song").isNull()
             | F.col("length").isNull())
    return flagged.groupBy("day", "artist").agg(
        F.sum("plays").alias("plays"),
        F.sum(F.when(error, F.col("plays")).otherwise(0)).alias("logging_errors"),
        F.sum(F.when(error, 0).otherwise(F.col("plays"))).alias("catalogue_gaps"))


def match_rate_by_day(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per UTC day: plays, plays with at least one exact match, and their share."""
    plays = relational.filter_plays(events).where(F.col("ts").isNotNull())
    keys = (catalog.select("artist_name", "title", "duration").distinct()
            .withColumn("_hit", F.lit(True)))
    flagged = plays.join(keys, relational.match_condition(plays, keys), "left")
    return (flagged.groupBy(tf.utc_date("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("plays"), F.count("_hit").alias("matched"))
            .withColumn("match_rate", F.col("matched") / F.col("plays")))


def songs_per_decade(catalog: DataFrame) -> DataFrame:
    songs = star.songs_dimension(catalog)
    decade = F.when(F.col("year") > 0, F.col("year") - F.col("year") % 10)
    return songs.groupBy(decade.alias("decade")).agg(
        F.countDistinct("song_id").alias("songs"), F.count(F.lit(1)).alias("rows"),
        (exact_sum("duration") / F.count("duration")).alias("mean_duration"))


COORDINATES = ("artist_latitude", "artist_longitude")


def delivery_changes(files: DataFrame, catalog: DataFrame) -> DataFrame:
    """What each delivered song file would change: path, song_id, status and changed columns.

    ``files`` has a path and the catalogue's columns.  A file is ``new`` if the catalogue lacks
    its song, ``changed`` if it differs in a column from all of the song's catalogue rows, and
    else ``same``.  NULL equals NULL, and coordinates compare as numbers where both are.
    """
    columns = [c for c in catalog.columns if c != "song_id"]
    rows = files.where(F.col("song_id").isNotNull()).select("path", "song_id", *columns)
    known = catalog.select("song_id", *[F.col(c).alias(f"_{c}") for c in columns]).distinct()

    def equal(c: str) -> F.Column:
        same = F.col(c).eqNullSafe(F.col(f"_{c}"))
        number = lambda name: F.col(name).try_cast("double")
        return same | F.coalesce(number(c) == number(f"_{c}"), F.lit(False)) \
            if c in COORDINATES else same

    found = (rows.join(known.withColumn("_known", F.lit(True)), "song_id", "left")
             .groupBy("path", "song_id").agg(
        F.max("_known").alias("known"), *[F.max(equal(c)).alias(c) for c in columns]))
    changed = F.when(F.col("known"), F.filter(
        F.array(*[F.when(~F.col(c), F.lit(c)) for c in columns]), lambda c: c.isNotNull())).otherwise(
        F.array().cast("array<string>"))
    return found.select("path", "song_id", changed.alias("changed"), "known").select(
        "path", "song_id", F.when(F.col("known").isNull(), "new").when(
            F.size("changed") > 0, "changed").otherwise("same").alias("status"), "changed")
