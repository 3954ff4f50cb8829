"""Builders of the star schema: one song-play fact and four dimensions.

Dimensions are whole-row DISTINCT combinations, exactly as the load defines
them: a listener seen at two levels, or an artist spelled with two locations,
repeats its key.  ``checks.audit_primary_key`` reports such keys and
``relational.star_join`` guards joins against them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions import time as tf
from encore.operators import keys, relational

USER_COLUMNS = {"userId": "user_id", "firstName": "first_name", "lastName": "last_name",
                "gender": "gender", "level": "level"}
SONG_COLUMNS = {"song_id": "song_id", "title": "title", "artist_id": "artist_id",
                "year": "year", "duration": "duration"}
ARTIST_COLUMNS = {"artist_id": "artist_id", "artist_name": "name",
                  "artist_location": "location", "artist_latitude": "latitude",
                  "artist_longitude": "longitude"}


def event_times(events: DataFrame) -> DataFrame:
    """Distinct whole-second event times of all events (a NULL ts gives a NULL time)."""
    return events.select(tf.epoch_ms_to_second("ts").alias("time")).distinct()


def time_dimension_from_times(times: DataFrame, time_col: str = "time") -> DataFrame:
    """Calendar parts of each distinct non-NULL second; deduplicated before deriving."""
    t = F.col(time_col)
    return times.where(t.isNotNull()).select(t.alias("start_time"), *tf.calendar_parts(t))


def time_dimension(events: DataFrame) -> DataFrame:
    """One row per distinct event second with hour, day, ISO week, month, year, weekday."""
    return time_dimension_from_times(event_times(events))


def users_candidates(events: DataFrame) -> DataFrame:
    """Distinct listener attribute combinations, NULL user ids included."""
    return relational.distinct_rows(relational.project_rename(events, USER_COLUMNS))


def users_dimension(events: DataFrame) -> DataFrame:
    """Distinct (user_id, first_name, last_name, gender, level); user_id NOT NULL."""
    return users_candidates(events).where(F.col("user_id").isNotNull())


def songs_candidates(catalog: DataFrame) -> DataFrame:
    return relational.distinct_rows(relational.project_rename(catalog, SONG_COLUMNS))


def songs_dimension(catalog: DataFrame) -> DataFrame:
    """Distinct (song_id, title, artist_id, year, duration); song_id NOT NULL."""
    return songs_candidates(catalog).where(F.col("song_id").isNotNull())


def artists_candidates(catalog: DataFrame) -> DataFrame:
    return relational.distinct_rows(relational.project_rename(catalog, ARTIST_COLUMNS))


def artists_dimension(catalog: DataFrame) -> DataFrame:
    """Distinct artist attribute combinations, coordinates kept as text; artist_id NOT NULL."""
    return artists_candidates(catalog).where(F.col("artist_id").isNotNull())


def songplay_rows(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Matched plays with the fact's columns, before ids are generated.

    The listener-side columns come from the event and the song, artist and
    location (the artist's, not the listener's) from the catalogue row.
    """
    plays = relational.filter_plays(events)
    return relational.match_plays(plays, catalog).select(
        tf.epoch_ms_to_second(F.col("e.ts")).alias("start_time"),
        F.col("e.userId").alias("user_id"),
        F.col("e.level").alias("level"),
        F.col("c.song_id").alias("song_id"),
        F.col("c.artist_id").alias("artist_id"),
        F.col("e.sessionId").alias("session_id"),
        F.col("c.artist_location").alias("location"),
        F.col("e.userAgent").alias("user_agent"),
    )


def songplays(events: DataFrame, catalog: DataFrame, first_id: int = 1,
              buckets: int | None = None) -> DataFrame:
    """The song-play fact: every (play, catalogue row) match with a dense unique id."""
    return keys.with_dense_id(songplay_rows(events, catalog), "songplay_id", start=first_id,
                              buckets=buckets)
