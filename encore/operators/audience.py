"""Exact distinct listeners of any period, from one stored set of listeners per day.

Each listener has a number, and a day's set is stored as bitmaps: one row for each range of
32,768 numbers in which anyone was active, with one bit per listener.  The listeners of a
period are the union of its days' sets, so nobody counts twice and the log isn't read again.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions import time as tf
from encore.operators import keys
from encore.operators.activity import known_listener
from encore.session import materialize
from encore.sources.tables import Warehouse

NUMBERS = "listener_numbers"
DAYS = "daily_listeners"


def add_active_days(warehouse: Warehouse, events: DataFrame) -> None:
    """Add the listeners of ``events`` to the stored sets of their days.

    New listeners get the next free numbers.  Only sets of days that ``events`` has are written;
    to add the same events again changes nothing.  A day that gets late listeners has several
    rows for a range until there are as many of those as of others; then all are merged.
    """
    active = materialize(events.where(F.col("ts").isNotNull() & known_listener()).select(
        F.col("userId").alias("user_id"), tf.utc_date("ts").alias("day")).distinct())
    names = active.select("user_id").distinct()
    if warehouse.exists(NUMBERS):
        known = warehouse.read(NUMBERS)
        names = names.join(known, "user_id", "left_anti")
        warehouse.append(materialize(keys.with_dense_id(
            names, "number", start=keys.max_id(known, "number") + 1)), NUMBERS)
    else:
        warehouse.append(keys.with_dense_id(names, "number"), NUMBERS)
    numbered = active.join(warehouse.read(NUMBERS), "user_id")
    warehouse.append(numbered.groupBy("day", F.bitmap_bucket_number("number").alias("range")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("listeners")), DAYS)
    stored = warehouse.read(DAYS).select("day", "range")
    if stored.count() > 2 * stored.distinct().count():
        warehouse.replace(daily_sets(warehouse), DAYS)


def daily_sets(warehouse: Warehouse) -> DataFrame:
    """(day, range, listeners): one bitmap per day and range of listener numbers."""
    return warehouse.read(DAYS).groupBy("day", "range").agg(
        F.bitmap_or_agg("listeners").alias("listeners"))


def listeners_per_period(sets: DataFrame, periods: Mapping[str, int | None]) -> DataFrame:
    """Per day with any listener, the distinct listeners of the last so many days, that day
    included, for each named period (None: of all days so far)."""
    sets = materialize(sets)
    # The days of the calendar are few, however many listeners there are.
    days = [r["day"] for r in sets.select("day").distinct().orderBy("day").collect()]
    grid = sets.select("range").distinct().withColumn(
        "day", F.explode(F.array(*map(F.lit, days)).cast("array<date>")))
    by_day = Window.partitionBy("range").orderBy(F.unix_date("day"))
    union = lambda days: F.bitmap_count(F.bitmap_or_agg("listeners").over(by_day.rangeBetween(
        Window.unboundedPreceding if days is None else 1 - days, Window.currentRow)))
    counts = grid.join(sets, ["range", "day"], "left").select(
        "day", *[union(days).alias(name) for name, days in periods.items()])
    return counts.groupBy("day").agg(*[F.sum(name).alias(name) for name in periods])
