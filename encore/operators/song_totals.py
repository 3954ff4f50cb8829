"""Each song's daily plays and listeners, kept current by signed changes.

A change says that a listener's plays of a song on a day grow or shrink by some number, so plays
that arrive, plays that are withdrawn and songs that arrive late are all treated alike.  Changes
are stored in numbered sets, each exactly once.  Applying a set recounts only the songs and days
that it names, from their changes; the log isn't read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions import time as tf
from encore.operators.activity import listener_or_null
from encore.operators.relational import MATCH_KEYS, match_condition
from encore.sources.tables import Warehouse
from encore.streaming import sinks

CHANGES = "song_total_changes"
TOTALS = "song_totals"


def song_names(songs: DataFrame) -> DataFrame:
    """The distinct names and lengths under which each song is played."""
    return songs.where(F.col("song_id").isNotNull()).select(
        "song_id", *[column for _, column in MATCH_KEYS]).distinct()


def daily_plays(log: DataFrame, new_log: DataFrame) -> DataFrame:
    """What each listener's plays of a song on a day are: ``old``, their number in ``log`` as
    delivered; ``arrived``, those that only ``new_log`` has; and ``repeated`` (0 or less), what
    ``old`` loses once rows equal in all columns, NULL equal to NULL, count once.

    ``user_id`` is NULL for plays of nobody known.  The columns that aren't counted by only tell
    rows apart, so a digest of 128 bits takes their place before rows are shuffled.
    """
    names = [column for column, _ in MATCH_KEYS]
    digest = F.unhex(F.md5(F.to_json(F.struct(*[c for c in log.columns if c not in names]))))
    keys = [*names, "day", "user_id"]
    rows = lambda plays, n: plays.where(F.col("ts").isNotNull()).select(
        *names, tf.utc_date("ts").alias("day"), listener_or_null().alias("user_id"),
        digest.alias("row"), F.lit(n).alias("n"))
    distinct = (rows(log, 1).unionByName(rows(new_log, 0)).groupBy(*keys, "row")
                .agg(F.sum("n").alias("n")))
    return distinct.groupBy(*keys).agg(
        F.sum("n").alias("old"), F.count_if(F.col("n") == 0).alias("arrived"),
        F.sum(F.when(F.col("n") > 1, 1 - F.col("n")).otherwise(0)).alias("repeated"))


def changes(plays: DataFrame, names: DataFrame, late_names: DataFrame) -> DataFrame:
    """(song_id, day, user_id, number, n): what the rows of ``daily_plays`` add to the songs they
    match (less than 0: withdraw), in four sets of changes.

    Set 0 has the ``old`` plays of the songs called ``names``, 1 those that ``arrived``, 2 the plays
    of the songs called ``late_names``, and 3 takes back the ``repeated`` ones of all songs.  Plays
    are matched once for all sets.
    """
    songs = names.withColumn("late", F.lit(False)).unionByName(late_names.withColumn("late", F.lit(True)))
    late = F.col("late")
    keys = ["song_id", "day", "user_id"]
    counted = plays.join(songs, match_condition(plays, songs)).groupBy(*keys).agg(
        F.sum(F.when(~late, F.col("old"))).alias("0"),
        F.sum(F.when(~late, F.col("arrived"))).alias("1"),
        F.sum(F.when(late, F.col("old") + F.col("arrived"))).alias("2"),
        F.sum("repeated").alias("3"))
    return counted.unpivot(keys, ["0", "1", "2", "3"], "number", "n").where(F.col("n") != 0)


def apply_changes(warehouse: Warehouse, number: int, changed: DataFrame) -> None:
    """Bring the stored totals up to date with set ``number`` of changes.

    A set is stored and counted once, however often it is applied, also after a stop at any
    point; ``changed`` isn't computed for a set that is stored already.  Totals that it doesn't
    touch keep their rows, and those without plays left go.
    """
    spark, path = warehouse.spark, f"{warehouse.root}/{CHANGES}"
    sinks.write_batch(changed, path, number)
    stored = sinks.numbered_batches(spark, path)
    kept = None
    if warehouse.exists(TOTALS):
        touched = stored.where(F.col(sinks.BATCH_COL) == number).select("song_id", "day").distinct()
        stored = stored.join(touched, ["song_id", "day"], "left_semi")
        kept = warehouse.read(TOTALS).join(touched, ["song_id", "day"], "left_anti")
    held = stored.groupBy("song_id", "day", "user_id").agg(F.sum("n").alias("n")).where(F.col("n") > 0)
    totals = held.groupBy("song_id", "day").agg(
        F.sum("n").alias("plays"), F.count("user_id").alias("listeners"))
    warehouse.replace(totals if kept is None else totals.unionByName(kept), TOTALS)
