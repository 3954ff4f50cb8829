"""Listener activity metrics over the raw activity log.

All are grouped aggregates; counts and distinct counts are combined map-side,
so the hot listener and the popular pages cost no more than their distinct
values.  Days and months are UTC calendar units of the epoch-millisecond ts.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions import time as tf
from encore.operators import ordered, relational
from encore.session import materialize

CANCELLED_PAGE = "Cancellation Confirmation"
ADVERT_PAGE = "Roll Advert"
FEEDBACK_PAGES = {"Thumbs Up": "thumbs_up", "Thumbs Down": "thumbs_down"}


def exact_sum(c: str) -> F.Column:
    """Sum of a double column computed exactly (as a decimal) and then rounded once,
    so the result does not depend on row order or partitioning."""
    return F.sum(F.col(c).cast("decimal(38,10)")).cast("double")


def known_listener() -> F.Column:
    """A listener id that is neither NULL nor empty."""
    return F.col("userId").isNotNull() & (F.col("userId") != "")


def listener_or_null() -> F.Column:
    return F.when(known_listener(), F.col("userId"))


def _is_play() -> F.Column:
    return F.col("page") == relational.PLAY_PAGE


def _safe_ratio(num: str, den: str) -> F.Column:
    return F.col(num).cast("double") / F.col(den).cast("double")


def daily_active_users(events: DataFrame) -> DataFrame:
    rows = events.where(F.col("ts").isNotNull() & known_listener())
    return rows.groupBy(tf.utc_date("ts").alias("day")).agg(
        F.countDistinct("userId").alias("active_users"),
        F.countDistinct(F.when(F.col("level") == "paid", F.col("userId"))).alias("paid_users"),
    )


def monthly_active_users(events: DataFrame) -> DataFrame:
    rows = events.where(F.col("ts").isNotNull() & known_listener())
    t = tf.epoch_ms_to_timestamp("ts")
    return rows.groupBy(F.year(t).alias("year"), F.month(t).alias("month")).agg(
        F.countDistinct("userId").alias("active_users"))


def user_activity_summary(events: DataFrame) -> DataFrame:
    rows = events.where(known_listener())
    play = _is_play()
    return rows.groupBy(F.col("userId").alias("user_id")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(play).alias("plays"),
        F.countDistinct("sessionId").alias("sessions"),
        F.countDistinct(F.when(play, F.col("artist")), F.when(play, F.col("song")))
        .alias("distinct_songs"),
        tf.epoch_ms_to_timestamp(F.min("ts")).alias("first_seen"),
        tf.epoch_ms_to_timestamp(F.max("ts")).alias("last_seen"),
    )


def session_summary(events: DataFrame) -> DataFrame:
    rows = relational.distinct_rows(events).where(F.col("sessionId").isNotNull())
    return rows.groupBy("sessionId").agg(
        F.max("userId").alias("user_id"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(_is_play()).alias("plays"),
        tf.epoch_ms_to_timestamp(F.min("ts")).alias("started"),
        tf.epoch_ms_to_timestamp(F.max("ts")).alias("ended"),
        ((F.max("ts") - F.min("ts")) / F.lit(1000.0)).alias("duration_seconds"),
    )


def page_counts(events: DataFrame) -> DataFrame:
    return events.groupBy("page").agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct(listener_or_null()).alias("users"),
    )


def page_transitions(events: DataFrame, chunk: int = 1000) -> DataFrame:
    """Pairs of pages where the second has the next greater position in the session.

    Rows are dealt once, by session and ``chunk`` positions; the last position of a chunk is
    joined to the first of the session's next one.
    """
    place = ["sessionId", "_b"]
    # Of the other columns only their hashes are needed, to tell repeated rows.
    others = [F.xxhash64(c) for c in events.columns if c not in ("sessionId", "iteminSession", "page")]
    rows = (events.where(F.col("sessionId").isNotNull() & F.col("iteminSession").isNotNull())
            .select("sessionId", F.floor(F.col("iteminSession") / chunk).alias("_b"), "iteminSession", "page",
                    F.xxhash64(F.lit(0), *others).alias("_rest"), F.xxhash64(F.lit(1), *others).alias("_same"))
            .repartition(*place).distinct())
    pages = (rows.groupBy(*place, "iteminSession", "page").agg(F.count(F.lit(1)).alias("n"))
             .groupBy(*place, "iteminSession").agg(F.collect_list(F.struct("page", "n")).alias("pages")))
    inside = Window.partitionBy(*place).orderBy("iteminSession")
    steps = materialize(pages.select(*place, "pages", F.lead("pages").over(inside).alias("next"),
                                     (F.row_number().over(inside) == 1).alias("_first")))
    following = steps.where("_first").select(*place, F.lead("pages").over(
        Window.partitionBy("sessionId").orderBy("_b")).alias("_after"))
    across = steps.where(F.col("next").isNull()).join(following, place).select(
        "pages", F.col("_after").alias("next"))
    return (steps.select("pages", "next").unionByName(across).where(F.col("next").isNotNull())
            .select(F.explode("pages").alias("a"), "next").select("a", F.explode("next").alias("b"))
            .groupBy(F.col("a.page").alias("from_page"), F.col("b.page").alias("to_page"))
            .agg(F.sum(F.col("a.n") * F.col("b.n")).alias("transitions")))


def listening_time_per_user_day(events: DataFrame) -> DataFrame:
    rows = events.where(_is_play() & F.col("ts").isNotNull() & known_listener())
    return rows.groupBy(F.col("userId").alias("user_id"), tf.utc_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.coalesce(exact_sum("length"), F.lit(0.0)).alias("seconds"),
    )


def error_rate_by_day(events: DataFrame) -> DataFrame:
    rows = events.where(F.col("ts").isNotNull())
    return (rows.groupBy(tf.utc_date("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_if(F.col("status") == 404).alias("errors"))
            .withColumn("error_rate", _safe_ratio("errors", "events")))


def plays_by_listener_location(events: DataFrame) -> DataFrame:
    return relational.filter_plays(events).groupBy("location").agg(
        F.count(F.lit(1)).alias("plays"),
        F.countDistinct(listener_or_null()).alias("listeners"),
    )


def ads_per_free_user_day(events: DataFrame) -> DataFrame:
    rows = events.where(F.col("ts").isNotNull() & (F.col("level") == "free") & known_listener())
    return (rows.groupBy(tf.utc_date("ts").alias("day"))
            .agg(F.count_if(F.col("page") == ADVERT_PAGE).alias("adverts"),
                 F.countDistinct("userId").alias("free_listeners"))
            .withColumn("adverts_per_listener", _safe_ratio("adverts", "free_listeners")))


def churned_users(events: DataFrame) -> DataFrame:
    """Listeners with a cancellation confirmation: when, at which level, plays before."""
    listeners = events.where(known_listener())
    cancels = listeners.where((F.col("page") == CANCELLED_PAGE) & F.col("ts").isNotNull())
    # Earliest confirmation; among rows sharing that ts the greatest level.
    churn = cancels.groupBy(F.col("userId").alias("user_id")).agg(
        F.min("ts").alias("churn_ts"),
        F.max_by("level", F.struct((-F.col("ts")).alias("neg_ts"), F.col("level"))).alias("level"),
    )
    plays = listeners.where(_is_play() & F.col("ts").isNotNull()).select(
        F.col("userId").alias("user_id"), "ts")
    plays = (relational.join_spread(plays, churn.select("user_id", "churn_ts"), "user_id", "ts")
             .where(F.col("ts") < F.col("churn_ts"))
             .groupBy("user_id").agg(F.count(F.lit(1)).alias("plays")))
    return (churn.join(plays, "user_id", "left")
            .select("user_id", tf.epoch_ms_to_timestamp("churn_ts").alias("churned_at"), "level",
                    F.coalesce("plays", F.lit(0)).cast("bigint").alias("plays")))


def churn_rate_by_month(events: DataFrame) -> DataFrame:
    rows = events.where(F.col("ts").isNotNull() & known_listener())
    t = tf.epoch_ms_to_timestamp("ts")
    active = rows.groupBy(F.year(t).alias("year"), F.month(t).alias("month")).agg(
        F.countDistinct("userId").alias("active_users"))
    churn = churned_users(events)
    churned = churn.groupBy(F.year("churned_at").alias("year"),
                            F.month("churned_at").alias("month")).agg(
        F.count(F.lit(1)).alias("churned_users"))
    return (active.join(churned, ["year", "month"], "left")
            .select("year", "month", "active_users",
                    F.coalesce("churned_users", F.lit(0)).cast("bigint").alias("churned_users"))
            .withColumn("churn_rate", _safe_ratio("churned_users", "active_users")))


def retention_cohorts(events: DataFrame) -> DataFrame:
    rows = events.where(F.col("ts").isNotNull() & known_listener())
    month = F.trunc(tf.utc_date("ts"), "month")
    active = materialize(rows.select(F.col("userId").alias("user_id"),
                                     month.alias("active_month")).distinct())
    cohorts = active.groupBy("user_id").agg(F.min("active_month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return (active.join(cohorts, "user_id")
            .groupBy("cohort_month", "active_month")
            .agg(F.count(F.lit(1)).alias("active_users"))
            .join(sizes, "cohort_month")
            .select("cohort_month", "active_month",
                    F.months_between("active_month", "cohort_month").cast("int")
                    .alias("month_offset"),
                    "active_users", "cohort_size"))


def user_tier_history(events: DataFrame) -> DataFrame:
    """Periods on one level per listener, from the first event of a run to the next run's."""
    rows = (events.where(F.col("ts").isNotNull() & F.col("level").isNotNull() & known_listener())
            .select("userId", "ts", "sessionId", "iteminSession", "level").distinct())
    runs = ordered.level_runs(rows, "userId", "ts", ["sessionId", "iteminSession"], "level")
    return runs.select(
        F.col("userId").alias("user_id"), "level",
        tf.epoch_ms_to_timestamp("run_start").alias("valid_from"),
        tf.epoch_ms_to_timestamp("next_run_start").alias("valid_to"),
        F.col("is_first"))


def tier_changes_by_month(events: DataFrame) -> DataFrame:
    changes = user_tier_history(events).where(~F.col("is_first"))
    return changes.groupBy(F.trunc(F.to_date("valid_from"), "month").alias("month"),
                           F.col("level").alias("to_level")).agg(
        F.count(F.lit(1)).alias("changes"),
        F.countDistinct("user_id").alias("listeners"))


def feedback_by_song(events: DataFrame, chunk: int = 1000) -> DataFrame:
    """Thumbs up/down attributed to the last play before them in the session."""
    rows = (relational.distinct_rows(events)
            .where(F.col("sessionId").isNotNull() & F.col("iteminSession").isNotNull())
            .select("sessionId", "iteminSession", "page", "artist", "song"))
    play = F.when(F.col("page") == relational.PLAY_PAGE, F.struct("artist", "song"))
    attributed = ordered.previous_value(rows, "sessionId", "iteminSession", play, "_play", chunk)
    fb = attributed.where(F.col("page").isin(*FEEDBACK_PAGES) & F.col("_play").isNotNull())
    return fb.groupBy(F.col("_play.artist").alias("artist"), F.col("_play.song").alias("song")).agg(
        *[F.count_if(F.col("page") == page).alias(name) for page, name in FEEDBACK_PAGES.items()])


def top_songs_per_user(events: DataFrame, k: int = 3) -> DataFrame:
    rows = relational.filter_plays(events).where(
        F.col("artist").isNotNull() & F.col("song").isNotNull() & known_listener())
    counts = rows.groupBy(F.col("userId").alias("user_id"), "artist", "song").agg(
        F.count(F.lit(1)).alias("plays"))
    ranked = ordered.top_k_per_group(
        counts, ["user_id"], [F.col("plays").desc(), F.col("artist"), F.col("song")], k)
    return ranked.select("user_id", F.col("rank").cast("int"), "artist", "song", "plays")


def users_latest_tier(events: DataFrame) -> DataFrame:
    """One row per listener with the attributes of its latest (ts, sessionId, iteminSession)."""
    rows = events.where(F.col("ts").isNotNull() & known_listener()).select(
        F.col("userId").alias("user_id"), "ts", "sessionId", "iteminSession",
        F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"),
        "gender", "level")
    latest = relational.latest_per_key(rows, "user_id", ["ts", "sessionId", "iteminSession"])
    return latest.select("user_id", "first_name", "last_name", "gender", "level",
                         tf.epoch_ms_to_timestamp("ts").alias("last_seen"))


def client_of(user_agent: str = "userAgent") -> F.Column:
    """The client application: the user agent's leading name before its first '/'."""
    return F.regexp_extract(F.col(user_agent), r"^([^/]+)/", 1)


def plays_by_client(events: DataFrame) -> DataFrame:
    """Plays, listeners and sessions per client application (NULL user agent its own value)."""
    plays = relational.filter_plays(events)
    return plays.groupBy(client_of().alias("client")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.countDistinct(listener_or_null()).alias("listeners"),
        F.countDistinct("sessionId").alias("sessions"))


SESSION_GAP_MS = 30 * 60 * 1000
_HOUR_MS = 3_600_000


def idle_gap_sessions(events: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Sessions rebuilt from each listener's event times, split at ``gap_ms`` idle time.

    Over distinct rows of known listeners with a ts, a listener's first event
    and every event more than ``gap_ms`` after the previous one open a new
    session.  One row per rebuilt session: its number per listener, start and
    end, distinct events and how many logged session ids it spans (more than
    one, or a logged id split over several rebuilt sessions, hints at session
    ids the app reuses or cuts).
    """
    rows = materialize(relational.distinct_rows(events)
                       .where(F.col("ts").isNotNull() & known_listener())
                       .select(F.col("userId").alias("user_id"), "ts", "sessionId"))
    times = rows.select("user_id", "ts").distinct()
    times = ordered.previous_value(times, "user_id", "ts", F.col("ts"), "_prev", _HOUR_MS)
    opens = F.col("_prev").isNull() | (F.col("ts") - F.col("_prev") > gap_ms)
    numbered = ordered.running_count(times, "user_id", "ts", opens, "session_no", _HOUR_MS)
    return (rows.join(numbered.select("user_id", "ts", "session_no"), ["user_id", "ts"])
            .groupBy("user_id", "session_no").agg(
                tf.epoch_ms_to_timestamp(F.min("ts")).alias("started"),
                tf.epoch_ms_to_timestamp(F.max("ts")).alias("ended"),
                F.count(F.lit(1)).alias("events"),
                F.countDistinct("sessionId").alias("logged_sessions")))


def listener_location_moves(events: DataFrame, mobile_plays: DataFrame) -> DataFrame:
    """Each listener seen at two or more locations, with first and last time at each."""
    seen = events.select("userId", "location", "ts").unionByName(
        mobile_plays.select("userId", "location", "ts"))
    stays = (seen.where(known_listener() & (F.col("location") != "") & F.col("ts").isNotNull())
             .groupBy(F.col("userId").alias("user_id"), "location")
             .agg(F.min("ts").alias("first"), F.max("ts").alias("last")))
    stays = materialize(stays)
    movers = stays.groupBy("user_id").count().where(F.col("count") > 1).select("user_id")
    return stays.join(movers, "user_id").select(
        "user_id", "location", tf.epoch_ms_to_timestamp("first").alias("first_seen"),
        tf.epoch_ms_to_timestamp("last").alias("last_seen"))


def shared_accounts(sessions: DataFrame, day_ms: int = 86_400_000) -> DataFrame:
    """Listeners with two or more sessions open at one instant: how many at most, when first,
    and for how long more than one was open.

    ``sessions`` has user_id, started and ended.  The numbers of sessions begun and ended so far
    are counted at every start and end, day by day, so no task sorts all sessions of a listener.
    """
    ms = lambda c: F.timestamp_diff("MILLISECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col(c))
    known = sessions.where((F.col("user_id") != "") & F.col("started").isNotNull())
    edges = known.select("user_id", F.inline(F.array(
        F.struct(ms("started").alias("at"), F.lit(1).alias("begun"), F.lit(0).alias("over")),
        F.struct(ms("ended").alias("at"), F.lit(0).alias("begun"), F.lit(1).alias("over")))))
    points = edges.groupBy("user_id", "at").agg(F.sum("begun").alias("begun"), F.sum("over").alias("over"))
    points = ordered.running_count(points, "user_id", "at", F.col("begun"), "all_begun", day_ms)
    points = ordered.running_count(points, "user_id", "at", F.col("over"), "all_over", day_ms)
    points = ordered.next_position(points, "user_id", "at", "until", day_ms)
    open_now = F.col("all_begun") - F.col("all_over") + F.col("over")
    shared = F.when(F.col("all_begun") - F.col("all_over") >= 2, F.col("until") - F.col("at")).otherwise(0)
    return (points.select("user_id", "at", "begun", open_now.alias("open"), shared.alias("shared"))
            .groupBy("user_id").agg(
                F.sum("begun").alias("sessions"), F.max("open").alias("peak_sessions"),
                F.max(F.struct("open", -F.col("at"))).alias("peak"), F.sum("shared").alias("shared"))
            .where(F.col("peak_sessions") >= 2)
            .select("user_id", "sessions", "peak_sessions",
                    tf.epoch_ms_to_timestamp(-F.col("peak.col2")).alias("peak_at"),
                    (F.col("shared") / 1000.0).cast("double").alias("overlap_seconds")))


def unusual_play_hours(events: DataFrame, times: float = 5.0) -> DataFrame:
    """Clock hours (UTC) with far more or fewer plays than usual for their weekday and hour.

    ``usual`` is the median over all weeks and ``spread`` the median distance from it, at least
    1; neither moves much for a few outages or peaks.  An hour is unusual if its plays are more
    than ``times`` the spread away.  Repeated rows count once; hours without plays count as 0.
    """
    hour = F.floor(F.col("ts") / 3_600_000)
    counts = (relational.filter_plays(events).where(F.col("ts").isNotNull()).distinct()
              .groupBy(hour.alias("hour")).agg(F.count(F.lit(1)).alias("plays")))
    counts = materialize(counts)
    every = counts.agg(F.min("hour").alias("low"), F.max("hour").alias("high")).where(
        F.col("low").isNotNull()).select(F.explode(F.sequence("low", "high")).alias("hour"))
    hours = every.join(counts, "hour", "left").select(
        "hour", F.pmod("hour", F.lit(24 * 7)).alias("slot"), F.coalesce("plays", F.lit(0)).alias("plays"))
    usual = hours.groupBy("slot").agg(F.median("plays").alias("usual"))
    away = hours.join(usual, "slot").withColumn("away", F.abs(F.col("plays") - F.col("usual")))
    spread = away.groupBy("slot").agg(F.greatest(F.median("away"), F.lit(1.0)).alias("spread"))
    return away.join(spread, "slot").where(F.col("away") > times * F.col("spread")).select(
        tf.epoch_ms_to_timestamp(F.col("hour") * 3_600_000).alias("hour_start"), "plays", "usual",
        "spread")


def frequent_page_sequences(events: DataFrame, share: float = 0.02) -> DataFrame:
    """Sequences of pages, plays left out, that at least ``share`` of all sessions go through:
    pages and the number of sessions.

    A session goes through a sequence if its pages come in that order, with others between them
    or not.  Repeated rows count once.  Longer sequences are only looked for among the sessions
    that go through their beginning.
    """
    rows = events.select("sessionId", "iteminSession", "page", "ts").distinct()
    sessions = events.select("sessionId").distinct().count()
    order = F.struct("iteminSession", "ts", "page")
    paths = materialize(
        rows.where(F.col("page") != relational.PLAY_PAGE).groupBy("sessionId")
        .agg(F.array_sort(F.collect_list(order)).alias("steps"))
        .select(F.transform("steps", lambda s: F.array(s.page)).alias("sequence")))
    least, with_pages = math.ceil(share * sessions - 1e-9), paths.count()
    if not with_pages:
        return events.sparkSession.createDataFrame([], "pages array<string>, sessions bigint")
    found = PrefixSpan(minSupport=max(0, least - 0.5) / with_pages, maxPatternLength=1_000,
                       sequenceCol="sequence").findFrequentSequentialPatterns(paths)
    return found.where(F.col("freq") >= least).select(
        F.flatten("sequence").alias("pages"), F.col("freq").alias("sessions"))
