"""Stored daily listener sets stay right as events come in portions, late and repeated."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from encore.functions.time import utc_date
from encore.operators import audience
from encore.plans import analytics
from encore.plans.warehouse import new_warehouse
from encore.sources.tables import read_table
from tests.compare import assert_matches_sql, assert_same_rows, rows_of

PERIODS = {"last_1": 1, "last_7": 7, "last_28": 28, "to_date": None}


def test_portions_give_the_same_counts(spark, small):
    events = read_table(spark, small, "listen_events")
    warehouse = new_warehouse(spark)
    part = F.pmod(F.xxhash64("userId", "ts"), F.lit(3))
    for i in (0, 1, 1, 2):
        audience.add_active_days(warehouse, events.where(part == i))
    assert_matches_sql(audience.listeners_per_period(audience.daily_sets(warehouse), PERIODS),
                       analytics.ROLLING_ACTIVE_LISTENERS_SQL, small, "portions")
    numbers = warehouse.read(audience.NUMBERS)
    assert numbers.count() == numbers.select("user_id").distinct().count() == (
        numbers.agg(F.max("number")).first()[0])


def test_late_events_touch_their_own_days_only(spark, small):
    events = read_table(spark, small, "listen_events").where("ts IS NOT NULL")
    warehouse = new_warehouse(spark)
    audience.add_active_days(warehouse, events)
    before = rows_of(warehouse.read(audience.DAYS))
    late = events.where(utc_date("ts") == dt.date(2019, 11, 5)).limit(2).withColumn(
        "userId", F.concat(F.lit("late-"), F.col("iteminSession")))
    audience.add_active_days(warehouse, late)
    after = rows_of(warehouse.read(audience.DAYS))
    added = [r for r in after if r not in before]
    assert len(after) == len(before) + len(added) and {r[0] for r in added} == {dt.date(2019, 11, 5)}


def test_many_ranges_and_no_events(spark):
    day = lambda d: 86_400_000 * d
    rows = spark.range(70_000).select(F.col("id").cast("string").alias("userId"),
                                      (day(1) * (F.col("id") % 3)).alias("ts"))
    warehouse = new_warehouse(spark)
    audience.add_active_days(warehouse, rows.limit(0))
    assert audience.listeners_per_period(audience.daily_sets(warehouse), PERIODS).count() == 0
    audience.add_active_days(warehouse, rows)
    found = audience.listeners_per_period(audience.daily_sets(warehouse), {"two": 2, "all": None})
    start = dt.date(1970, 1, 1)
    assert_same_rows(rows_of(found), [(start, 23334, 23334), (start + dt.timedelta(1), 46667, 46667),
                                      (start + dt.timedelta(2), 46666, 70000)])
