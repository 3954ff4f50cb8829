"""Approximate, mergeable summaries: distinct counts, quantiles, heavy hitters.

All are aggregate functions with partial (map-side) states that merge, so a
hot group costs one small sketch per task, and results do not depend on row
order or partitioning.

* distinct counts: theta sketches; exact while a group holds fewer distinct
  values than the nominal entries (4096 by default), relative standard error
  about 1/sqrt(nominal entries) above;
* quantiles: Greenwald-Khanna summaries (``percentile_approx``) with rank
  error at most n / ``accuracy``;
* heavy hitters: a frequent-items sketch (``approx_top_k``) tracking
  ``max_tracked`` items, whose count error is a small fraction of n.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def approx_distinct(value: Column | str, lg_nominal_entries: int = 12) -> Column:
    """Estimated number of distinct non-NULL values, as a bigint."""
    sketch = F.theta_sketch_agg(value, lg_nominal_entries)
    return F.round(F.theta_sketch_estimate(sketch)).cast("bigint")


def approx_distinct_per_group(df: DataFrame, group: Sequence[Column | str], value: str,
                              out: str, lg_nominal_entries: int = 12) -> DataFrame:
    return df.groupBy(*group).agg(approx_distinct(value, lg_nominal_entries).alias(out))


def approx_quantiles(df: DataFrame, value: str, quantiles: Sequence[float],
                     accuracy: int = 10_000) -> DataFrame:
    """One row per quantile q: a value of the input whose rank is within n/accuracy of q*n."""
    qs = [float(q) for q in quantiles]
    agg = df.where(F.col(value).isNotNull()).agg(
        F.percentile_approx(value, F.array(*[F.lit(q) for q in qs]), accuracy).alias("v"))
    return agg.select(F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"),
                                             F.col("v").alias("value"))).alias("z")).select(
        F.col("z.q").alias("q"), F.col("z.value").alias("value"))


def heavy_hitters(df: DataFrame, items: Sequence[str], k: int = 50,
                  min_share: float = 0.00375, max_tracked: int = 100_000) -> DataFrame:
    """Items whose estimated count is at least ``min_share`` of the rows, at most ``k`` of them.

    Items are compared exactly: a tuple of columns travels as its JSON text.
    Returns the item columns and ``est_plays``.
    """
    key = F.to_json(F.struct(*[F.col(c) for c in items]))
    schema = T.StructType([df.schema[c] for c in items])
    agg = df.select(key.alias("_key")).agg(
            F.count(F.lit(1)).alias("n"),
            F.expr(f"approx_top_k(_key, {k}, {max_tracked})").alias("top"))
    top = agg.select("n", F.explode("top").alias("t")).where(
        F.col("t.count") >= F.col("n") * min_share)
    return top.select(F.from_json(F.col("t.item"), schema).alias("i"),
                      F.col("t.count").cast("bigint").alias("est_plays")).select(
        *[F.col(f"i.{c}").alias(c) for c in items], "est_plays")
