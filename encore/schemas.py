"""Declared schemas of the staging and star tables.

The staging tables keep the column names, order and types of the raw feeds.
The star tables carry their declared constraints here (NOT NULL columns, text
widths in bytes, primary key, sort key) so that loaders, checks and writers
all read them from one place.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


# Column types used by the declared tables, by their SQL names.
_TYPES = {
    "string": T.StringType(), "int": T.IntegerType(), "bigint": T.LongType(),
    "double": T.DoubleType(), "timestamp_ntz": T.TimestampNTZType(),
}


def _struct(spec: str) -> T.StructType:
    """``"a string, b int"`` as a nullable StructType (usable before any session exists)."""
    fields = [item.split() for item in spec.split(",")]
    return T.StructType([T.StructField(name, _TYPES[kind], True) for name, kind in fields])


# Activity log as staged: 18 columns in feed order.
STG_EVENTS = _struct(
    "artist string, auth string, firstName string, gender string, iteminSession int, "
    "lastName string, length double, level string, location string, method string, "
    "page string, registration bigint, sessionId int, song string, status int, ts bigint, "
    "userAgent string, userId string"
)

# Song catalogue as staged: 10 columns, loaded by key name.
STG_SONGS = _struct(
    "num_songs int, artist_id string, artist_latitude string, artist_longitude string, "
    "artist_location string, artist_name string, song_id string, title string, "
    "duration double, year int"
)

EVENT_TIMES = _struct("time timestamp_ntz")

SONGPLAYS = _struct(
    "songplay_id bigint, start_time timestamp_ntz, user_id string, level string, "
    "song_id string, artist_id string, session_id int, location string, user_agent string"
)
USERS = _struct("user_id string, first_name string, last_name string, gender string, level string")
SONGS = _struct("song_id string, title string, artist_id string, year int, duration double")
ARTISTS = _struct("artist_id string, name string, location string, latitude string, longitude string")
TIMES = _struct(
    "start_time timestamp_ntz, hour int, day int, week int, month int, year int, weekday int"
)

# As stored: the time dimension keeps its timestamp and calendar parts as text.
TIMES_STORED = _struct(
    "start_time string, hour string, day string, week string, month string, year string, "
    "weekday string"
)
SONGPLAYS_STORED = _struct(
    "songplay_id bigint, start_time string, user_id string, level string, song_id string, "
    "artist_id string, session_id int, location string, user_agent string"
)

RAW_EVENT_LINES = _struct("path string, line_no int, text string")
RAW_SONG_FILES = _struct("path string, body string")
QUARANTINE = _struct("table_name string, path string, line_no int, reason string, text string")


@dataclass(frozen=True)
class TableSpec:
    """Constraints and layout of one warehouse table."""

    name: str
    schema: T.StructType
    not_null: tuple[str, ...] = ()
    max_bytes: dict[str, int] = field(default_factory=dict)
    key: str | None = None
    sort_key: str | None = None
    even: bool = False


STAGING_EVENTS = TableSpec(
    "stg_events", STG_EVENTS, max_bytes={"auth": 10, "gender": 10, "level": 10, "method": 10}
)
STAGING_SONGS = TableSpec("stg_songs", STG_SONGS)
EVENT_TIMES_TABLE = TableSpec("event_times", EVENT_TIMES)
TIMES_TABLE = TableSpec(
    "times",
    TIMES_STORED,
    not_null=("start_time", "hour", "day", "week", "month", "year", "weekday"),
    key="start_time",
    sort_key="start_time",
)
USERS_TABLE = TableSpec(
    "users", USERS, not_null=("user_id",), max_bytes={"gender": 5, "level": 5},
    key="user_id", sort_key="user_id",
)
SONGS_TABLE = TableSpec("songs", SONGS, not_null=("song_id",), key="song_id", sort_key="song_id")
ARTISTS_TABLE = TableSpec(
    "artists", ARTISTS, not_null=("artist_id",), key="artist_id", sort_key="artist_id"
)
SONGPLAYS_TABLE = TableSpec(
    "songplays", SONGPLAYS_STORED, not_null=("songplay_id",), max_bytes={"level": 5},
    key="songplay_id", sort_key="start_time", even=True,
)

# Warehouse tables in reporting order.
WAREHOUSE_TABLES = (
    STAGING_EVENTS, STAGING_SONGS, EVENT_TIMES_TABLE, TIMES_TABLE, USERS_TABLE, SONGS_TABLE,
    ARTISTS_TABLE, SONGPLAYS_TABLE,
)
STAR_TABLES = (TIMES_TABLE, USERS_TABLE, SONGS_TABLE, ARTISTS_TABLE, SONGPLAYS_TABLE)
