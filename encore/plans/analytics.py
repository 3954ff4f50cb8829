"""Listening analytics jobs over the activity log and the song-play fact.

Each job has, beside it, SQL stating the same result over the input tables
(DuckDB dialect); the tests run both and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.operators import activity, audience, playstats, star
from encore.plans.warehouse import new_warehouse
from encore.sources.tables import read_table


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "listen_events")


def _fact_rows(spark: SparkSession, folder: str) -> DataFrame:
    return star.songplay_rows(_events(spark, folder), read_table(spark, folder, "song_catalog"))


# Shared SQL fragments: listeners with an id, and the fact's rows without ids.
_KNOWN = "userId IS NOT NULL AND userId <> ''"
_FACT_SQL = """
  SELECT make_timestamp((e.ts - e.ts % 1000) * 1000) AS start_time, e.userId AS user_id,
         e.level, c.song_id, c.artist_id, e.sessionId AS session_id
  FROM listen_events e JOIN song_catalog c
    ON e.artist = c.artist_name AND e.song = c.title AND e.length = c.duration
  WHERE e.page = 'NextSong'"""


def daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct active listeners per UTC day, and how many of them were on paid."""
    return activity.daily_active_users(_events(spark, folder))


DAILY_ACTIVE_USERS_SQL = f"""
SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS day, count(DISTINCT userId) AS active_users,
       count(DISTINCT CASE WHEN level = 'paid' THEN userId END) AS paid_users
FROM listen_events WHERE ts IS NOT NULL AND {_KNOWN} GROUP BY 1"""


def monthly_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct active listeners per UTC calendar month."""
    return activity.monthly_active_users(_events(spark, folder))


MONTHLY_ACTIVE_USERS_SQL = f"""
SELECT CAST(year(make_timestamp(ts * 1000)) AS INT) AS year,
       CAST(month(make_timestamp(ts * 1000)) AS INT) AS month,
       count(DISTINCT userId) AS active_users
FROM listen_events WHERE ts IS NOT NULL AND {_KNOWN} GROUP BY 1, 2"""


def user_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per listener: events, plays, sessions, distinct songs, first and last activity."""
    return activity.user_activity_summary(_events(spark, folder))


USER_ACTIVITY_SUMMARY_SQL = f"""
SELECT userId AS user_id, count(*) AS events, count(*) FILTER (WHERE page = 'NextSong') AS plays,
       count(DISTINCT sessionId) AS sessions,
       count(DISTINCT CASE WHEN page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL
                           THEN struct_pack(a := artist, s := song) END) AS distinct_songs,
       make_timestamp(min(ts) * 1000) AS first_seen, make_timestamp(max(ts) * 1000) AS last_seen
FROM listen_events WHERE {_KNOWN} GROUP BY 1"""


def session_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per session: listener, distinct events, plays, start, end and length in seconds."""
    return activity.session_summary(_events(spark, folder))


SESSION_SUMMARY_SQL = """
SELECT sessionId, max(userId) AS user_id, count(*) AS events,
       count(*) FILTER (WHERE page = 'NextSong') AS plays,
       make_timestamp(min(ts) * 1000) AS started, make_timestamp(max(ts) * 1000) AS ended,
       (max(ts) - min(ts)) / 1000.0 AS duration_seconds
FROM (SELECT DISTINCT * FROM listen_events) WHERE sessionId IS NOT NULL GROUP BY 1"""


def page_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Events and distinct listeners per app page."""
    return activity.page_counts(_events(spark, folder))


PAGE_COUNTS_SQL = f"""
SELECT page, count(*) AS events, count(DISTINCT CASE WHEN {_KNOWN} THEN userId END) AS users
FROM listen_events GROUP BY 1"""


def page_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """How often one page directly follows another within a session."""
    return activity.page_transitions(_events(spark, folder))


PAGE_TRANSITIONS_SQL = """
WITH r AS (SELECT DISTINCT sessionId, iteminSession, page FROM (SELECT DISTINCT * FROM listen_events)
           WHERE sessionId IS NOT NULL AND iteminSession IS NOT NULL),
     p AS (SELECT sessionId, iteminSession,
                  lead(iteminSession) OVER (PARTITION BY sessionId ORDER BY iteminSession) AS nxt
           FROM (SELECT DISTINCT sessionId, iteminSession FROM r)),
     d AS (SELECT * FROM (SELECT DISTINCT * FROM listen_events)
           WHERE sessionId IS NOT NULL AND iteminSession IS NOT NULL)
SELECT a.page AS from_page, b.page AS to_page, count(*) AS transitions
FROM d a JOIN p USING (sessionId, iteminSession)
JOIN d b ON b.sessionId = a.sessionId AND b.iteminSession = p.nxt
GROUP BY 1, 2"""


def listening_time_per_user_day(spark: SparkSession, folder: str) -> DataFrame:
    """Plays and seconds listened per listener and UTC day, matched or not."""
    return activity.listening_time_per_user_day(_events(spark, folder))


LISTENING_TIME_PER_USER_DAY_SQL = f"""
SELECT userId AS user_id, CAST(make_timestamp(ts * 1000) AS DATE) AS day, count(*) AS plays,
       coalesce(CAST(sum(CAST(length AS DECIMAL(38,10))) AS DOUBLE), 0.0) AS seconds
FROM listen_events WHERE page = 'NextSong' AND ts IS NOT NULL AND {_KNOWN} GROUP BY 1, 2"""


def error_rate_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Share of requests per UTC day that returned not-found."""
    return activity.error_rate_by_day(_events(spark, folder))


ERROR_RATE_BY_DAY_SQL = """
SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS day, count(*) AS events,
       count(*) FILTER (WHERE status = 404) AS errors,
       CAST(count(*) FILTER (WHERE status = 404) AS DOUBLE) / count(*) AS error_rate
FROM listen_events WHERE ts IS NOT NULL GROUP BY 1"""


def plays_by_listener_location(spark: SparkSession, folder: str) -> DataFrame:
    """Plays and listeners by the listener's own location."""
    return activity.plays_by_listener_location(_events(spark, folder))


PLAYS_BY_LISTENER_LOCATION_SQL = f"""
SELECT location, count(*) AS plays, count(DISTINCT CASE WHEN {_KNOWN} THEN userId END) AS listeners
FROM listen_events WHERE page = 'NextSong' GROUP BY 1"""


def ads_per_free_user_day(spark: SparkSession, folder: str) -> DataFrame:
    """Adverts shown per free-tier listener per UTC day."""
    return activity.ads_per_free_user_day(_events(spark, folder))


ADS_PER_FREE_USER_DAY_SQL = f"""
SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS day,
       count(*) FILTER (WHERE page = 'Roll Advert') AS adverts,
       count(DISTINCT userId) AS free_listeners,
       CAST(count(*) FILTER (WHERE page = 'Roll Advert') AS DOUBLE) / count(DISTINCT userId)
         AS adverts_per_listener
FROM listen_events WHERE ts IS NOT NULL AND level = 'free' AND {_KNOWN} GROUP BY 1"""


def churned_users(spark: SparkSession, folder: str) -> DataFrame:
    """Listeners who cancelled: when, at which level, and plays before that."""
    return activity.churned_users(_events(spark, folder))


CHURNED_USERS_SQL = f"""
WITH c AS (SELECT userId, min(ts) AS cts FROM listen_events
           WHERE {_KNOWN} AND page = 'Cancellation Confirmation' AND ts IS NOT NULL GROUP BY 1),
     l AS (SELECT c.userId, max(e.level) AS level FROM c JOIN listen_events e
             ON e.userId = c.userId AND e.ts = c.cts AND e.page = 'Cancellation Confirmation'
           GROUP BY 1),
     p AS (SELECT c.userId, count(*) AS plays FROM c JOIN listen_events e
             ON e.userId = c.userId AND e.page = 'NextSong' AND e.ts < c.cts GROUP BY 1)
SELECT c.userId AS user_id, make_timestamp(c.cts * 1000) AS churned_at, l.level,
       coalesce(p.plays, 0) AS plays
FROM c JOIN l USING (userId) LEFT JOIN p USING (userId)"""


def churn_rate_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each month's active listeners who cancelled in that month."""
    return activity.churn_rate_by_month(_events(spark, folder))


CHURN_RATE_BY_MONTH_SQL = f"""
WITH a AS (SELECT CAST(year(make_timestamp(ts * 1000)) AS INT) AS year,
                  CAST(month(make_timestamp(ts * 1000)) AS INT) AS month,
                  count(DISTINCT userId) AS active_users
           FROM listen_events WHERE ts IS NOT NULL AND {_KNOWN} GROUP BY 1, 2),
     c AS (SELECT userId, min(ts) AS cts FROM listen_events
           WHERE {_KNOWN} AND page = 'Cancellation Confirmation' AND ts IS NOT NULL GROUP BY 1),
     m AS (SELECT CAST(year(make_timestamp(cts * 1000)) AS INT) AS year,
                  CAST(month(make_timestamp(cts * 1000)) AS INT) AS month, count(*) AS n
           FROM c GROUP BY 1, 2)
SELECT a.year, a.month, a.active_users, coalesce(m.n, 0) AS churned_users,
       CAST(coalesce(m.n, 0) AS DOUBLE) / a.active_users AS churn_rate
FROM a LEFT JOIN m USING (year, month)"""


def retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly first-activity cohorts and how many of each are active in later months."""
    return activity.retention_cohorts(_events(spark, folder))


RETENTION_COHORTS_SQL = f"""
WITH a AS (SELECT DISTINCT userId, CAST(date_trunc('month', make_timestamp(ts * 1000)) AS DATE) AS m
           FROM listen_events WHERE ts IS NOT NULL AND {_KNOWN}),
     c AS (SELECT userId, min(m) AS cohort FROM a GROUP BY 1),
     s AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT c.cohort AS cohort_month, a.m AS active_month,
       CAST(date_diff('month', c.cohort, a.m) AS INT) AS month_offset,
       count(*) AS active_users, any_value(s.cohort_size) AS cohort_size
FROM a JOIN c USING (userId) JOIN s ON s.cohort = c.cohort GROUP BY 1, 2, 3"""


def user_tier_history(spark: SparkSession, folder: str) -> DataFrame:
    """Periods each listener spent on the free or paid level."""
    return activity.user_tier_history(_events(spark, folder)).drop("is_first")


_TIER_RUNS_SQL = f"""
WITH r AS (SELECT DISTINCT userId, ts, sessionId, iteminSession, level FROM listen_events
           WHERE ts IS NOT NULL AND level IS NOT NULL AND {_KNOWN}),
     l AS (SELECT *, lag(level) OVER (PARTITION BY userId ORDER BY ts, sessionId NULLS FIRST,
                                       iteminSession NULLS FIRST) AS prev FROM r),
     s AS (SELECT userId, level, ts, prev IS NULL AS first_run FROM l
           WHERE prev IS NULL OR prev <> level)"""

USER_TIER_HISTORY_SQL = _TIER_RUNS_SQL + """
SELECT userId AS user_id, level, make_timestamp(ts * 1000) AS valid_from,
       make_timestamp(lead(ts) OVER (PARTITION BY userId ORDER BY ts) * 1000) AS valid_to
FROM s"""


def tier_changes_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Upgrades to paid and downgrades to free per month."""
    return activity.tier_changes_by_month(_events(spark, folder))


TIER_CHANGES_BY_MONTH_SQL = _TIER_RUNS_SQL + """
SELECT CAST(date_trunc('month', make_timestamp(ts * 1000)) AS DATE) AS month, level AS to_level,
       count(*) AS changes, count(DISTINCT userId) AS listeners
FROM s WHERE NOT first_run GROUP BY 1, 2"""


def feedback_by_song(spark: SparkSession, folder: str) -> DataFrame:
    """Thumbs up and down per song, each attributed to the last play before it."""
    return activity.feedback_by_song(_events(spark, folder))


FEEDBACK_BY_SONG_SQL = """
WITH d AS (SELECT DISTINCT * FROM listen_events),
     f AS (SELECT sessionId, iteminSession, page FROM d
           WHERE page IN ('Thumbs Up', 'Thumbs Down') AND sessionId IS NOT NULL),
     a AS (SELECT f.page, arg_max(struct_pack(artist := p.artist, song := p.song), p.iteminSession)
                  AS play
           FROM f JOIN d p ON p.sessionId = f.sessionId AND p.page = 'NextSong'
                          AND p.iteminSession < f.iteminSession
           GROUP BY f.sessionId, f.iteminSession, f.page)
SELECT play.artist AS artist, play.song AS song,
       count(*) FILTER (WHERE page = 'Thumbs Up') AS thumbs_up,
       count(*) FILTER (WHERE page = 'Thumbs Down') AS thumbs_down
FROM a GROUP BY 1, 2"""


def top_songs_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Each listener's three most played (artist, song) pairs."""
    return activity.top_songs_per_user(_events(spark, folder))


TOP_SONGS_PER_USER_SQL = f"""
WITH c AS (SELECT userId AS user_id, artist, song, count(*) AS plays FROM listen_events
           WHERE page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL AND {_KNOWN}
           GROUP BY 1, 2, 3),
     r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY plays DESC, artist, song)
                  AS rk FROM c)
SELECT user_id, CAST(rk AS INT) AS rank, artist, song, plays FROM r WHERE rk <= 3"""


def users_latest_tier(spark: SparkSession, folder: str) -> DataFrame:
    """One row per listener with the attributes of its latest event."""
    return activity.users_latest_tier(_events(spark, folder))


USERS_LATEST_TIER_SQL = f"""
SELECT user_id, x.f AS first_name, x.l AS last_name, x.g AS gender, x.v AS level,
       make_timestamp(x.t * 1000) AS last_seen
FROM (SELECT userId AS user_id,
             max(struct_pack(t := ts, s := sessionId, i := iteminSession, f := firstName,
                             l := lastName, g := gender, v := level)) AS x
      FROM listen_events WHERE ts IS NOT NULL AND {_KNOWN} GROUP BY 1)"""


def plays_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows per hour of the day."""
    return playstats.plays_per_hour(_fact_rows(spark, folder))


PLAYS_PER_HOUR_SQL = f"""
SELECT CAST(hour(start_time) AS INT) AS hour, count(*) AS plays FROM ({_FACT_SQL})
WHERE start_time IS NOT NULL GROUP BY 1"""


def top_songs(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most played catalogue songs."""
    return playstats.top_songs(_fact_rows(spark, folder))


TOP_SONGS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY plays DESC, song_id) AS INT) AS rank, song_id, plays,
       listeners
FROM (SELECT song_id, count(*) AS plays, count(DISTINCT user_id) AS listeners
      FROM ({_FACT_SQL}) WHERE song_id IS NOT NULL GROUP BY 1)
ORDER BY plays DESC, song_id LIMIT 10"""


def top_artists(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most played artists."""
    return playstats.top_artists(_fact_rows(spark, folder))


TOP_ARTISTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY plays DESC, artist_id) AS INT) AS rank, artist_id, plays,
       listeners, songs
FROM (SELECT artist_id, count(*) AS plays, count(DISTINCT user_id) AS listeners,
             count(DISTINCT song_id) AS songs
      FROM ({_FACT_SQL}) WHERE artist_id IS NOT NULL GROUP BY 1)
ORDER BY plays DESC, artist_id LIMIT 10"""


def top_songs_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """The five most played songs of each calendar month."""
    return playstats.top_songs_per_month(_fact_rows(spark, folder))


TOP_SONGS_PER_MONTH_SQL = f"""
WITH c AS (SELECT CAST(year(start_time) AS INT) AS year, CAST(month(start_time) AS INT) AS month,
                  song_id, count(*) AS plays
           FROM ({_FACT_SQL}) WHERE start_time IS NOT NULL AND song_id IS NOT NULL GROUP BY 1, 2, 3),
     r AS (SELECT *, row_number() OVER (PARTITION BY year, month ORDER BY plays DESC, song_id) AS rk
           FROM c)
SELECT year, month, CAST(rk AS INT) AS rank, song_id, plays FROM r WHERE rk <= 5"""


def plays_by_level_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily plays and listeners split by subscription level."""
    return playstats.plays_by_level_per_day(_fact_rows(spark, folder))


PLAYS_BY_LEVEL_PER_DAY_SQL = f"""
SELECT CAST(start_time AS DATE) AS day, level, count(*) AS plays,
       count(DISTINCT user_id) AS listeners
FROM ({_FACT_SQL}) WHERE start_time IS NOT NULL GROUP BY 1, 2"""


def co_listened_artists(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of artists played in the same session, in at least two sessions."""
    return playstats.co_listened_artists(_fact_rows(spark, folder))


CO_LISTENED_ARTISTS_SQL = f"""
WITH s AS (SELECT DISTINCT session_id, artist_id FROM ({_FACT_SQL})
           WHERE session_id IS NOT NULL AND artist_id IS NOT NULL)
SELECT a.artist_id AS artist_a, b.artist_id AS artist_b, count(*) AS sessions
FROM s a JOIN s b ON a.session_id = b.session_id AND a.artist_id < b.artist_id
GROUP BY 1, 2 HAVING count(*) >= 2"""


def plays_by_client(spark: SparkSession, folder: str) -> DataFrame:
    """Plays, listeners and sessions per client application named in the user agent."""
    return activity.plays_by_client(_events(spark, folder))


PLAYS_BY_CLIENT_SQL = f"""
SELECT regexp_extract(userAgent, '^([^/]+)/', 1) AS client, count(*) AS plays,
       count(DISTINCT CASE WHEN {_KNOWN} THEN userId END) AS listeners,
       count(DISTINCT sessionId) AS sessions
FROM listen_events WHERE page = 'NextSong' GROUP BY 1"""


def plays_by_weekday_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Song plays of the fact per weekday (Sunday 0) and hour: the weekly rhythm."""
    return playstats.plays_by_weekday_hour(_fact_rows(spark, folder))


PLAYS_BY_WEEKDAY_HOUR_SQL = f"""
SELECT CAST(dayofweek(start_time) AS INT) AS weekday, CAST(hour(start_time) AS INT) AS hour,
       count(*) AS plays
FROM ({_FACT_SQL}) WHERE start_time IS NOT NULL GROUP BY 1, 2"""


def unplayed_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Song-dimension rows of songs that no play ever matched."""
    catalog = read_table(spark, folder, "song_catalog")
    return playstats.unplayed_songs(star.songs_dimension(catalog), _fact_rows(spark, folder))


UNPLAYED_SONGS_SQL = f"""
SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalog
WHERE song_id IS NOT NULL
  AND song_id NOT IN (SELECT song_id FROM ({_FACT_SQL}) WHERE song_id IS NOT NULL)"""


def idle_gap_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions rebuilt from listener event times split at 30 idle minutes."""
    return activity.idle_gap_sessions(_events(spark, folder))


IDLE_GAP_SESSIONS_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM listen_events WHERE ts IS NOT NULL AND {_KNOWN}),
     t AS (SELECT DISTINCT userId, ts FROM r),
     p AS (SELECT userId, ts, lag(ts) OVER (PARTITION BY userId ORDER BY ts) AS prev FROM t),
     n AS (SELECT userId, ts,
                  sum(CASE WHEN prev IS NULL OR ts - prev > 1800000 THEN 1 ELSE 0 END)
                    OVER (PARTITION BY userId ORDER BY ts) AS session_no FROM p)
SELECT r.userId AS user_id, CAST(n.session_no AS BIGINT) AS session_no,
       make_timestamp(min(r.ts) * 1000) AS started, make_timestamp(max(r.ts) * 1000) AS ended,
       count(*) AS events, count(DISTINCT r.sessionId) AS logged_sessions
FROM r JOIN n ON n.userId = r.userId AND n.ts = r.ts GROUP BY 1, 2"""


def listener_location_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Listeners seen at more than one location, with the first and last time at each."""
    return activity.listener_location_moves(_events(spark, folder),
                                            read_table(spark, folder, "mobile_plays"))


LISTENER_LOCATION_MOVES_SQL = """
WITH s AS (SELECT userId AS user_id, location, ts FROM listen_events
           UNION ALL SELECT userId, location, ts FROM mobile_plays),
     p AS (SELECT user_id, location, min(ts) AS a, max(ts) AS b FROM s
           WHERE user_id <> '' AND location <> '' AND ts IS NOT NULL GROUP BY 1, 2)
SELECT user_id, location, make_timestamp(a * 1000) AS first_seen, make_timestamp(b * 1000) AS last_seen
FROM p WHERE user_id IN (SELECT user_id FROM p GROUP BY 1 HAVING count(*) > 1)"""


def shared_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Listeners who have several sessions open at the same time, a sign of a shared account."""
    return activity.shared_accounts(session_summary(spark, folder))


SHARED_ACCOUNTS_SQL = f"""
WITH s AS (SELECT user_id, epoch_ms(started) AS a, epoch_ms(ended) AS b FROM ({SESSION_SUMMARY_SQL})
           WHERE user_id <> '' AND started IS NOT NULL),
     p AS (SELECT user_id, a AS t FROM s UNION SELECT user_id, b FROM s),
     n AS (SELECT user_id, t, lead(t) OVER (PARTITION BY user_id ORDER BY t) AS u FROM p),
     o AS (SELECT n.user_id, t, u, count(*) AS open, count(*) FILTER (WHERE b > t) AS after
           FROM n JOIN s ON s.user_id = n.user_id AND a <= t AND b >= t GROUP BY 1, 2, 3)
SELECT user_id, (SELECT count(*) FROM s WHERE s.user_id = o.user_id) AS sessions,
       max(open) AS peak_sessions, make_timestamp(arg_max(t, (open, -t)) * 1000) AS peak_at,
       sum(CASE WHEN after >= 2 THEN u - t ELSE 0 END) / 1000.0::DOUBLE AS overlap_seconds
FROM o GROUP BY 1 HAVING max(open) >= 2"""


def rolling_active_listeners(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct listeners of the last 1, 7 and 28 days and to date, for every day, from
    stored daily sets."""
    warehouse = new_warehouse(spark)
    audience.add_active_days(warehouse, _events(spark, folder))
    return audience.listeners_per_period(audience.daily_sets(warehouse), {
        "last_1": 1, "last_7": 7, "last_28": 28, "to_date": None})


ROLLING_ACTIVE_LISTENERS_SQL = f"""
WITH active AS (SELECT DISTINCT CAST(make_timestamp(ts * 1000) AS DATE) AS day, userId
                FROM listen_events WHERE ts IS NOT NULL AND {_KNOWN})
SELECT d.day, count(DISTINCT CASE WHEN a.day = d.day THEN userId END) AS last_1,
       count(DISTINCT CASE WHEN a.day > d.day - 7 THEN userId END) AS last_7,
       count(DISTINCT CASE WHEN a.day > d.day - 28 THEN userId END) AS last_28,
       count(DISTINCT userId) AS to_date
FROM (SELECT DISTINCT day FROM active) d JOIN active a ON a.day <= d.day GROUP BY 1"""


def unusual_play_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Hours with far more or fewer song plays than usual for that weekday and hour."""
    return activity.unusual_play_hours(_events(spark, folder))


UNUSUAL_PLAY_HOURS_SQL = """
WITH counts AS (SELECT CAST(floor(ts / 3600000) AS BIGINT) AS hour, count(*) AS plays
                FROM (SELECT DISTINCT * FROM listen_events WHERE page = 'NextSong' AND ts IS NOT NULL)
                GROUP BY 1),
     hours AS (SELECT h.hour, h.hour % 168 AS slot, coalesce(plays, 0) AS plays
               FROM (SELECT unnest(generate_series(min(hour), max(hour))) AS hour FROM counts) h
               LEFT JOIN counts USING (hour)),
     away AS (SELECT *, median(plays) OVER (PARTITION BY slot) AS usual FROM hours),
     judged AS (SELECT *, greatest(1.0, median(abs(plays - usual)) OVER (PARTITION BY slot)) AS spread
                FROM away)
SELECT make_timestamp(hour * 3600000000) AS hour_start, plays, CAST(usual AS DOUBLE) AS usual,
       CAST(spread AS DOUBLE) AS spread
FROM judged WHERE abs(plays - usual) > 5 * spread"""


def frequent_page_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Sequences of app pages that at least 2% of sessions go through."""
    return activity.frequent_page_sequences(_events(spark, folder))
