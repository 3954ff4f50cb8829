"""Matching misspelt names: texts within two typing errors, found without comparing all pairs.

Two texts at most one error apart are equal once up to one character is deleted from each.  So
an index of such deletion variants finds them by equality.  With two errors over an artist and
a title together, one of three things holds:

* the artist is right, and the first or the second half of the title has at most one error;
* the artist has at most one error, and the first or the second half of the title is right;
* the title is right, and the first or the second half of the artist has at most one error.

Each gives keys that a misspelt play and its catalogue song share.  A key holds most of one
name and at least half of the other, so few songs share it; those are then compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.operators.relational import filter_plays
from encore.session import materialize

ERRORS = 2
# Halves count up to so many characters from their end of the name: bounds a long name's keys.
REACH = 24


def deletions(text: Column) -> Column:
    """A text and all that it becomes by deleting one character."""
    return F.transform(F.sequence(F.lit(0), F.length(text)), lambda i: F.concat(
        F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))


def _variants(texts: Column) -> Column:
    return F.array_distinct(F.flatten(F.transform(texts, deletions)))


def _halves(text: Column, misspelt: bool, errors: int) -> list[Column]:
    """The first and the second half of a text.  A misspelt text's own halves may be shifted, so
    for it each is a choice of beginnings or endings: the right text may have up to ``errors``
    characters more or less, and up to one of them in that half."""
    n, spread, shift = F.length(text), errors * misspelt, (errors - 1) * misspelt

    def lengths(rounded: int) -> Column:
        halves = F.transform(F.sequence(F.greatest(F.lit(0), n - spread), n + spread),
                             lambda m: F.least(F.lit(REACH), F.floor((m + rounded) / 2).cast("int")))
        return F.array_distinct(F.flatten(F.transform(halves, lambda h: F.sequence(
            F.greatest(F.lit(0), h - shift), h + shift))))

    return [F.transform(lengths(0), lambda k: F.substring(text, F.lit(1), k)),
            F.transform(lengths(1), lambda k: F.substring(
                text, F.greatest(F.lit(1), n - k + 1), F.least(k, n)))]


def match_keys(artist: Column, title: Column, misspelt: bool) -> Column:
    """Hashes of which a misspelt (artist, title) and one within two errors share at least one."""
    def keys(kind: int, whole: Column, parts: Column) -> Column:
        return F.transform(parts, lambda part: F.xxhash64(F.lit(kind), whole, part))

    near = _variants(F.array(*[F.substring(artist, 1, REACH + d)
                               for d in ((-1, 0, 1) if misspelt else (0,))]))
    both = lambda kind: lambda part: keys(kind, part, near)
    found = []
    for side, half in enumerate(_halves(title, misspelt, ERRORS)):
        found.append(keys(side, artist, _variants(half)))
    for side, half in enumerate(_halves(artist, misspelt, ERRORS)):
        found.append(keys(2 + side, title, _variants(half)))
    for side, half in enumerate(_halves(title, misspelt, 1)):
        found.append(F.flatten(F.transform(half, both(4 + side))))
    return F.array_distinct(F.flatten(F.array(*found)))


def misspelt_plays(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """(artist, song, plays) of song plays whose artist and title no catalogue row has together."""
    named = filter_plays(events).where(F.col("artist").isNotNull() & F.col("song").isNotNull())
    known = catalog.select(F.col("artist_name").alias("artist"), F.col("title").alias("song")).distinct()
    # Stored first: Spark would otherwise compare the single plays, and one song may have many.
    counts = materialize(named.groupBy("artist", "song").agg(F.count(F.lit(1)).alias("plays")))
    return counts.join(known, ["artist", "song"], "left_anti")


def match_misspelt_plays(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalogue songs within two typing errors of what misspelt plays name.

    One row per misspelt (artist, song) and catalogue (song_id, artist_name, title): ``edits``,
    the characters to insert, delete or replace in both names together, and the number of plays.
    All songs that near are given, not only the nearest; NULL names match nothing.
    """
    # Few rows with much work each: deal them over as many tasks as a shuffle has.
    tasks = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    numbered = lambda df: materialize(df.repartition(tasks).withColumn(
        "_id", F.monotonically_increasing_id()))
    played = numbered(misspelt_plays(events, catalog))
    songs = catalog.select("song_id", "artist_name", "title").distinct()
    names = numbered(songs.select("artist_name", "title").distinct().dropna())

    asked = played.select(F.col("_id").alias("_play"), F.explode(match_keys(
        F.col("artist"), F.col("song"), True)).alias("_key"))
    filed = names.select(F.col("_id").alias("_name"), F.explode(match_keys(
        F.col("artist_name"), F.col("title"), False)).alias("_key"))
    pairs = asked.join(filed, "_key").select("_play", "_name").distinct()

    errors = lambda a, b: F.levenshtein(a, b, ERRORS)
    near = (pairs.join(played.withColumnRenamed("_id", "_play"), "_play")
            .join(names.withColumnRenamed("_id", "_name"), "_name")
            .withColumn("_a", errors("artist", "artist_name"))
            .withColumn("_s", errors("song", "title"))
            .where((F.col("_a") >= 0) & (F.col("_s") >= 0) & (F.col("_a") + F.col("_s") <= ERRORS)))
    return near.join(songs, ["artist_name", "title"]).select(
        "artist", "song", "song_id", "artist_name", "title",
        (F.col("_a") + F.col("_s")).alias("edits"), "plays")
