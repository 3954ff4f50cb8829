"""Planted outages and peaks are found, and normal weeks aren't."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from encore import schemas
from encore.operators import activity

HOUR = 3_600_000


def test_planted_outage_and_peak(spark):
    """A made-up log: eight weeks that are busy by day and quiet by night."""
    rng = random.Random(9)
    counts = {}
    for hour in range(8 * 168):
        usual = 40 if 8 <= hour % 24 < 22 else 4
        counts[hour] = {500: 0, 501: 1, 900: 90}.get(hour, usual + rng.randint(-2, 2))
    rows = spark.createDataFrame(list(counts.items()), "hour bigint, n int").select(
        "hour", F.explode(F.sequence(F.lit(1), "n")).alias("i"), "n").where("n > 0")
    named = {"page": F.lit("NextSong"), "ts": F.col("hour") * HOUR + F.col("i"),
             "userId": F.lit("9")}
    events = rows.select(*[named.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name)
                           for f in schemas.STG_EVENTS.fields])
    found = activity.unusual_play_hours(events.union(events)).select(
        (F.unix_millis(F.to_timestamp(F.col("hour_start").cast("string"))) / HOUR).cast("int"),
        "plays").collect()
    assert sorted(map(tuple, found)) == [(500, 0), (501, 1), (900, 90)]
    assert activity.unusual_play_hours(events.limit(0)).count() == 0
