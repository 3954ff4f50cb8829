"""Data-quality jobs: repeated and late deliveries, catalogue conflicts, misses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.operators import column_rules, quality, spelling
from encore.sources.tables import read_table, with_stored_order


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "listen_events")


def _catalog(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "song_catalog")


def dedupe_events(spark: SparkSession, folder: str) -> DataFrame:
    """The activity log with every repeated delivery removed."""
    return quality.dedupe_events(_events(spark, folder))


DEDUPE_EVENTS_SQL = "SELECT DISTINCT * FROM listen_events"


def duplicate_event_report(spark: SparkSession, folder: str) -> DataFrame:
    """Activity-log rows delivered more than once, with their number of copies."""
    return quality.duplicate_event_report(_events(spark, folder))


DUPLICATE_EVENT_REPORT_SQL = """
SELECT sessionId, iteminSession, userId, ts, page, copies
FROM (SELECT artist, auth, firstName, gender, iteminSession, lastName, length, level, location,
             method, page, registration, sessionId, song, status, ts, userAgent, userId,
             count(*) AS copies
      FROM listen_events
      GROUP BY artist, auth, firstName, gender, iteminSession, lastName, length, level, location,
               method, page, registration, sessionId, song, status, ts, userAgent, userId)
WHERE copies >= 2"""


def late_event_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows delivered more than an hour behind the greatest event time seen before them."""
    events = with_stored_order(_events(spark, folder))
    return quality.late_event_report(events)



def artist_attribute_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Artists recorded with more than one name, location or coordinate pair."""
    return quality.artist_attribute_conflicts(_catalog(spark, folder))


ARTIST_ATTRIBUTE_CONFLICTS_SQL = """
WITH v AS (SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude,
                           artist_longitude FROM song_catalog WHERE artist_id IS NOT NULL)
SELECT artist_id, count(*) AS variants,
       list_sort(list_distinct(list(artist_name))) AS names,
       list_sort(list_distinct(list(artist_location))) AS locations
FROM v GROUP BY 1 HAVING count(*) >= 2"""


def unmatched_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Plays without an exact catalogue match, per played artist, title and length."""
    return quality.unmatched_plays(_events(spark, folder), _catalog(spark, folder))


UNMATCHED_PLAYS_SQL = """
SELECT artist, song, length, count(*) AS plays,
       count(DISTINCT CASE WHEN userId IS NOT NULL AND userId <> '' THEN userId END) AS listeners
FROM listen_events e
WHERE page = 'NextSong' AND NOT EXISTS (
  SELECT 1 FROM song_catalog c
  WHERE c.artist_name = e.artist AND c.title = e.song AND c.duration = e.length)
GROUP BY 1, 2, 3"""


def near_miss_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Unmatched plays that match a catalogue song up to case, outer blanks or 0.1 s."""
    return quality.near_miss_plays(_events(spark, folder), _catalog(spark, folder))


NEAR_MISS_PLAYS_SQL = UNMATCHED_PLAYS_SQL.join(["WITH u AS (", """)
SELECT u.artist, u.song, u.length, c.song_id, max(c.artist_name) AS artist_name,
       max(c.title) AS title, max(c.duration) AS duration, max(u.plays) AS plays
FROM u JOIN song_catalog c
  ON lower(trim(u.artist)) = lower(trim(c.artist_name)) AND lower(trim(u.song)) = lower(trim(c.title))
 AND abs(u.length - c.duration) <= 0.1
GROUP BY 1, 2, 3, 4"""])


def unmatched_play_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Unmatched plays per day and artist, split into logging errors and catalogue gaps."""
    return quality.unmatched_play_trend(_events(spark, folder), _catalog(spark, folder))


UNMATCHED_PLAY_TREND_SQL = """
WITH u AS (
  SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS day, artist,
         artist IS NULL OR song IS NULL OR length IS NULL OR EXISTS (
           SELECT 1 FROM song_catalog c
           WHERE lower(trim(e.artist)) = lower(trim(c.artist_name))
             AND lower(trim(e.song)) = lower(trim(c.title)) AND abs(e.length - c.duration) <= 0.1) AS error
  FROM listen_events e
  WHERE page = 'NextSong' AND ts IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM song_catalog c
    WHERE c.artist_name = e.artist AND c.title = e.song AND c.duration = e.length))
SELECT day, artist, count(*) AS plays, count(*) FILTER (WHERE error) AS logging_errors,
       count(*) FILTER (WHERE NOT error) AS catalogue_gaps
FROM u GROUP BY 1, 2"""


def match_rate_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Plays per UTC day and the share that find a catalogue row."""
    return quality.match_rate_by_day(_events(spark, folder), _catalog(spark, folder))


MATCH_RATE_BY_DAY_SQL = """
SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS day, count(*) AS plays,
       count(*) FILTER (WHERE hit) AS matched,
       CAST(count(*) FILTER (WHERE hit) AS DOUBLE) / count(*) AS match_rate
FROM (SELECT ts, EXISTS (SELECT 1 FROM song_catalog c WHERE c.artist_name = e.artist
                         AND c.title = e.song AND c.duration = e.length) AS hit
      FROM listen_events e WHERE page = 'NextSong' AND ts IS NOT NULL)
GROUP BY 1"""


def songs_per_decade(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue profile: songs and mean duration per release decade."""
    return quality.songs_per_decade(_catalog(spark, folder))


SONGS_PER_DECADE_SQL = """
SELECT CASE WHEN year > 0 THEN year - year % 10 END AS decade, count(DISTINCT song_id) AS songs,
       count(*) AS rows,
       CAST(sum(CAST(duration AS DECIMAL(38,10))) AS DOUBLE) / count(duration) AS mean_duration
FROM (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalog
      WHERE song_id IS NOT NULL)
GROUP BY 1"""


def match_misspelt_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue songs within two typing errors of what plays without a match name."""
    return spelling.match_misspelt_plays(_events(spark, folder), _catalog(spark, folder))


def catalogue_column_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which catalogue columns determine which others, with the rows that break each rule."""
    return column_rules.column_rules(_catalog(spark, folder))
