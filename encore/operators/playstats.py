"""Usage reports over the song-play fact (matched plays, fan-out included).

They take fact rows without ids (``star.songplay_rows``): none of them needs
the generated key, so the numbering shuffles are skipped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators import ordered
from encore.session import materialize


def plays_per_hour(fact: DataFrame) -> DataFrame:
    rows = fact.where(F.col("start_time").isNotNull())
    return rows.groupBy(F.hour("start_time").alias("hour")).agg(F.count(F.lit(1)).alias("plays"))


def top_songs(fact: DataFrame, k: int = 10) -> DataFrame:
    counts = fact.where(F.col("song_id").isNotNull()).groupBy("song_id").agg(
        F.count(F.lit(1)).alias("plays"), F.countDistinct("user_id").alias("listeners"))
    ranked = ordered.top_k(counts, [F.col("plays").desc(), F.col("song_id")], k)
    return ranked.select(F.col("rank").cast("int"), "song_id", "plays", "listeners")


def top_artists(fact: DataFrame, k: int = 10) -> DataFrame:
    counts = fact.where(F.col("artist_id").isNotNull()).groupBy("artist_id").agg(
        F.count(F.lit(1)).alias("plays"), F.countDistinct("user_id").alias("listeners"),
        F.countDistinct("song_id").alias("songs"))
    ranked = ordered.top_k(counts, [F.col("plays").desc(), F.col("artist_id")], k)
    return ranked.select(F.col("rank").cast("int"), "artist_id", "plays", "listeners", "songs")


def top_songs_per_month(fact: DataFrame, k: int = 5) -> DataFrame:
    rows = fact.where(F.col("start_time").isNotNull() & F.col("song_id").isNotNull())
    counts = rows.groupBy(F.year("start_time").alias("year"), F.month("start_time").alias("month"),
                          "song_id").agg(F.count(F.lit(1)).alias("plays"))
    ranked = ordered.top_k_per_group(counts, ["year", "month"],
                                     [F.col("plays").desc(), F.col("song_id")], k)
    return ranked.select("year", "month", F.col("rank").cast("int"), "song_id", "plays")


def plays_by_level_per_day(fact: DataFrame) -> DataFrame:
    rows = fact.where(F.col("start_time").isNotNull())
    return rows.groupBy(F.to_date("start_time").alias("day"), "level").agg(
        F.count(F.lit(1)).alias("plays"), F.countDistinct("user_id").alias("listeners"))


def pairs_within_groups(df: DataFrame, group: str, item: str, extra: Sequence[str] = (),
                        cell: int = 2000) -> DataFrame:
    """Every (item_a, item_b) pair with item_a < item_b that share a group.

    ``df`` holds distinct (group, item) rows.  A group of k items is cut into
    s = ceil(k / ``cell``) hash buckets and each pair of buckets is its own
    join key, so every cell pairs about ``cell`` items with ``cell`` items and
    a huge group spreads its pairs over s*s tasks instead of one.  Each row is
    copied s times, far fewer rows than the pairs themselves.  ``extra``
    columns are carried as ``<col>_a`` and ``<col>_b``.
    """
    df = materialize(df)
    width = df.groupBy(group).agg(F.count(F.lit(1)).alias("_k")).select(
        group, F.greatest(F.lit(1), F.ceil(F.col("_k") / F.lit(float(cell))))
        .cast("int").alias("_s"))
    cells = df.join(width, group).withColumn(
        "_b", F.pmod(F.xxhash64(item), F.col("_s")).cast("int"))
    fan = F.explode(F.sequence(F.lit(0), F.col("_s") - 1))
    left = cells.select(group, F.col(item).alias("item_a"),
                        *[F.col(c).alias(f"{c}_a") for c in extra],
                        F.col("_b").alias("_ba"), fan.alias("_bb"))
    right = cells.select(group, F.col(item).alias("item_b"),
                         *[F.col(c).alias(f"{c}_b") for c in extra],
                         F.col("_b").alias("_bb"), fan.alias("_ba"))
    return (left.join(right, [group, "_ba", "_bb"]).where(F.col("item_a") < F.col("item_b"))
            .drop("_ba", "_bb"))


def co_listened_artists(fact: DataFrame, min_sessions: int = 2) -> DataFrame:
    """Sessions in which both artists of a pair were played, for pairs with enough sessions.

    Sessions are reduced to their distinct artists first; pairs come from
    ``pairs_within_groups``, so one very long session cannot stall a task.
    """
    per_session = (fact.where(F.col("session_id").isNotNull() & F.col("artist_id").isNotNull())
                   .select("session_id", "artist_id").distinct())
    pairs = pairs_within_groups(per_session, "session_id", "artist_id")
    return (pairs.groupBy(F.col("item_a").alias("artist_a"), F.col("item_b").alias("artist_b"))
            .agg(F.count(F.lit(1)).alias("sessions"))
            .where(F.col("sessions") >= min_sessions))


def plays_by_weekday_hour(fact: DataFrame) -> DataFrame:
    """Fact rows per (weekday, hour) of start_time: the weekly listening rhythm."""
    rows = fact.where(F.col("start_time").isNotNull())
    return rows.groupBy((F.dayofweek("start_time") - 1).alias("weekday"),
                        F.hour("start_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("plays"))


def unplayed_songs(songs: DataFrame, fact: DataFrame) -> DataFrame:
    """Song-dimension rows whose song_id no fact row carries (catalogue never played)."""
    played = fact.where(F.col("song_id").isNotNull()).select("song_id").distinct()
    return songs.join(played, "song_id", "left_anti")
