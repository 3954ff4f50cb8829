"""Projection, filtering, matching and distinct operators.

Each takes and returns DataFrames and only uses built-in expressions, so
Catalyst can prune columns and push the filters down to the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.layout import replicated
from encore.session import materialize

PLAY_PAGE = "NextSong"

# Catalogue columns each event is matched on, as (event column, catalogue column).
MATCH_KEYS = (("artist", "artist_name"), ("song", "title"), ("length", "duration"))


def project_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Pick columns and rename them: ``{"userId": "user_id", ...}`` in output order."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def filter_plays(events: DataFrame) -> DataFrame:
    """Events whose page is exactly ``NextSong`` (a song play); NULL pages drop out."""
    return events.where(F.col("page") == PLAY_PAGE)


def match_condition(events: DataFrame, catalog: DataFrame):
    """Exact three-part match: artist name, title and duration (as a double)."""
    cond = None
    for ev_col, cat_col in MATCH_KEYS:
        part = events[ev_col] == catalog[cat_col]
        cond = part if cond is None else cond & part
    return cond


def match_catalog(events: DataFrame, catalog: DataFrame, how: str = "inner") -> DataFrame:
    """Join events to catalogue rows on the exact three-part key.

    NULL keys never match and repeated rows on either side multiply.  The join
    algorithm is left to Spark: broadcast when the catalogue side measures
    small, otherwise a sort-merge join whose skewed partitions (very popular
    songs) adaptive execution splits.
    """
    e = events.alias("e")
    c = catalog.alias("c")
    return e.join(c, match_condition(e, c), how)


def popular_songs(plays: DataFrame, at_least: int) -> list[int]:
    """Hashes of artist and title of the songs with about ``at_least`` plays or more.

    One pass with bounded memory: a frequent-items sketch keeps the thousand most played songs.
    """
    song = F.xxhash64(*[ev for ev, _ in MATCH_KEYS[:2]])
    top = plays.where(F.col("artist").isNotNull() & F.col("song").isNotNull()).select(
        song.alias("_song")).agg(F.expr("approx_top_k(_song, 1000, 20000)").alias("top")).first()["top"]
    return [t["item"] for t in top or [] if t["count"] >= at_least]


def match_plays(plays: DataFrame, catalog: DataFrame, at_least: int = 100_000,
                parts: int = 64) -> DataFrame:
    """``match_catalog`` for plays, of which a few songs may hold a large share.

    The plays of a song with ``at_least`` of them are dealt over ``parts`` join keys, and its
    catalogue rows are repeated for each, so no task gets all plays of a popular song.
    """
    popular = popular_songs(plays, at_least)
    if not popular:
        return match_catalog(plays, catalog)
    # Which part a play goes to has no effect on what it matches.
    spread = F.pmod(F.xxhash64("ts", "userId", "sessionId"), F.lit(parts)).cast("int")
    played, listed = (F.xxhash64(*[pair[side] for pair in MATCH_KEYS[:2]]).isin(popular)
                      for side in (0, 1))
    e = plays.withColumn("_part", F.when(played, spread).otherwise(0)).alias("e")
    c = catalog.withColumn("_part", F.explode(F.when(
        listed, F.sequence(F.lit(0), F.lit(parts - 1))).otherwise(F.array(F.lit(0))))).alias("c")
    return e.join(c, match_condition(e, c) & (F.col("e._part") == F.col("c._part")))


def match_catalog_report(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every event matched to catalogue rows, with the columns of the match report."""
    return match_catalog(events, catalog).select(
        "e.ts", "e.userId", "e.sessionId", "e.iteminSession", "e.page", "e.artist", "e.song",
        "e.length", "c.song_id", "c.artist_id", "c.artist_location", "c.year",
    )


def unmatched(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Events with no exact catalogue match (anti join; NULL keys never match)."""
    keys = catalog.select(*[cat for _, cat in MATCH_KEYS]).distinct()
    return events.join(keys, match_condition(events, keys), "left_anti")


def distinct_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Whole-row DISTINCT (NULLs compare equal), optionally over a projection.

    Aggregated map-side first, so repeated rows collapse before the shuffle and
    a hot key costs no more than its distinct combinations.
    """
    if columns is not None:
        df = df.select(*columns)
    return df.distinct()


def latest_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row greatest in ``order`` (NULL lowest).

    Written as a ``max`` over a struct, a partial aggregate, so even a key that
    holds a third of all rows is reduced map-side instead of sorted in one task.
    Ties on ``order`` keep the row greatest in its remaining columns.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])).alias("_m")
    agg = df.groupBy(*keys).agg(packed)
    return agg.select(*keys, *[F.col(f"_m.{c}").alias(c) for c in df.columns if c not in keys])


def one_row_per_key(df: DataFrame, key: str) -> DataFrame:
    """Keep, per key, the row greatest in its remaining columns left to right (NULL lowest)."""
    rest = [c for c in df.columns if c != key]
    return latest_per_key(df, key, rest).select(*df.columns)


def star_join(fact: DataFrame, dims: Sequence[tuple[DataFrame, str, Sequence[tuple[str, str]]]],
              broadcast_bytes: int | None = None) -> DataFrame:
    """Attach dimension attributes to each fact row without changing the row count.

    ``dims`` lists ``(dimension, key, [(column, output name), ...])``.  Each
    dimension is first reduced to one row per key, so a repeated key can never
    multiply fact rows, then left-joined on the key.  With ``broadcast_bytes``
    it is stored first, and replicated to every worker if it takes at most that
    many bytes; otherwise Spark decides from measured sizes.
    """
    out = fact
    for dim, key, attrs in dims:
        one = one_row_per_key(dim, key).select(
            F.col(key).alias(f"_k_{key}"), *[F.col(a).alias(alias) for a, alias in attrs]
        )
        if broadcast_bytes is not None:
            one = replicated(materialize(one), broadcast_bytes)
        out = out.join(one, out[key] == one[f"_k_{key}"], "left").drop(f"_k_{key}")
    return out


def join_spread(rows: DataFrame, other: DataFrame, key: str, by: str, parts: int = 64,
                how: str = "inner") -> DataFrame:
    """Join on ``key`` with the rows of each key spread over ``parts`` by a hash of ``by``.

    ``other`` has few rows a key and is repeated for every part.  However many rows one key
    holds, no task gets them all, and an aggregate by the key that follows combines them first.
    """
    spread = rows.withColumn("_part", F.pmod(F.xxhash64(by), F.lit(parts)).cast("int"))
    repeated = other.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return spread.join(repeated, [key, "_part"], how).drop("_part")


def songplay_subtotals(plays: DataFrame) -> DataFrame:
    """Plays, listeners and artists for every combination of month, gender and release decade,
    and for every subset of the three; ``by`` names the subset.

    A listener's or artist's plays are first counted for each combination, and only these counts
    are copied into the subsets.  The counts of one listener or artist lie in one partition by
    then, so they are told apart in each subset without a shuffle of the copies.  The number of
    partitions is given, since merged by their size before copying they'd be too large after it.
    """
    partitions = int(plays.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = ["month", "gender", "decade"]
    month = F.struct(F.year("start_time").alias("year"), F.month("start_time").alias("month"))
    decade = F.when(F.col("song_year") > 0, F.col("song_year") - F.col("song_year") % 10)
    rows = plays.select(month.alias("month"), "gender", decade.alias("decade"),
                        F.when(F.col("user_id") != "", F.col("user_id")).alias("listener"),
                        F.col("artist_name").alias("artist"))
    counted = (rows.unpivot(groups, ["listener", "artist"], "kind", "name")
               .groupBy("kind", "name", *groups).agg(F.count(F.lit(1)).alias("plays"))
               .repartition(partitions, "kind", "name"))
    subsets = [",".join(s) for n in range(len(groups) + 1) for s in combinations(groups, n)]
    copied = counted.withColumn("by", F.explode(F.array(*[F.lit(s) for s in subsets]))).withColumns(
        {g: F.when(F.col("by").contains(g), F.col(g)) for g in groups})
    named = copied.groupBy("kind", "name", "by", *groups).agg(F.sum("plays").alias("plays"))
    of = lambda kind, column: F.when(F.col("kind") == kind, F.col(column))
    totals = named.groupBy("by", *groups).agg(
        F.sum(of("listener", "plays")).alias("plays"), F.count(of("listener", "name")).alias("listeners"),
        F.count(of("artist", "name")).alias("artists"))
    return totals.select("by", "month.year", "month.month", "gender", "decade",
                         "plays", "listeners", "artists")
