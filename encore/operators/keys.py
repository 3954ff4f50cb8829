"""Generated keys: dense, repeatable surrogate ids for any row set.

A global ``row_number`` would put every row in one task, and
``monotonically_increasing_id`` changes with the input partitioning.  Here the
ids are a function of the row multiset only, so a rerun over the same input
stores the same ``(id, row)`` pairs:

1. rows are hashed into a fixed number of buckets; the bucket sizes (a table of
   at most that many rows, so its broadcast is bounded) give each bucket an
   offset through a running sum;
2. within a bucket rows are numbered in row order, so each row crosses the
   network once;
3. if a bucket is so large that a row must be heavily repeated, identical rows
   first collapse into ``(row, copies)`` with a map-side aggregate, are numbered
   by a running sum of ``copies`` and expand back.  A row with more than
   ``chunk`` copies is cut into chunks that are spread over tasks, so it never
   lands whole in one task.  The ids are the same either way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.session import materialize


# Hash buckets used for numbering.  Ids depend only on the row multiset and this
# count, never on session settings, so reruns anywhere give the same ids.  It
# bounds the offset table (broadcast) and leaves room for tens of thousands of
# numbering tasks.
BUCKETS = 1 << 16


def with_dense_id(df: DataFrame, id_col: str, start: int = 1, buckets: int | None = None,
                  chunk: int = 100_000) -> DataFrame:
    """Prepend ``id_col``: ids ``start .. start + count - 1``, each used once.

    The rows are checkpointed (written once to the shared checkpoint folder), so the input plan
    runs once however many branches read it.
    """
    cols = df.columns
    buckets = buckets or BUCKETS
    rows = materialize(df.withColumn("_bucket", F.pmod(F.xxhash64(*cols), F.lit(buckets))))

    sizes = materialize(rows.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size")))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))

    if (sizes.agg(F.max("_size")).first()[0] or 0) <= chunk:
        position = F.row_number().over(Window.partitionBy("_bucket").orderBy(*cols))
        return (rows.withColumn("_position", position).join(F.broadcast(offsets), "_bucket")
                .select((F.lit(start - 1) + F.col("_offset") + F.col("_position")).alias(id_col), *cols))

    grouped = materialize(rows.groupBy("_bucket", *cols).agg(F.count(F.lit(1)).alias("_copies")))
    in_bucket = (Window.partitionBy("_bucket").orderBy(*cols)
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    numbered = (grouped.withColumn("_upto", F.sum("_copies").over(in_bucket))
                .join(F.broadcast(offsets), "_bucket")
                .select(*cols, "_copies", (F.lit(start) + F.col("_offset") + F.col("_upto")
                                           - F.col("_copies")).alias("_first")))

    most = grouped.agg(F.max("_copies")).first()[0] or 0
    if most <= chunk:
        expanded = numbered.select(*cols, F.explode(F.sequence(
            F.col("_first"), F.col("_first") + F.col("_copies") - 1)).alias(id_col))
        return expanded.select(id_col, *cols)

    numbered = materialize(numbered)
    small = numbered.where(F.col("_copies") <= chunk).select(
        *cols, "_first", F.col("_copies").alias("_n"))
    big = (numbered.where(F.col("_copies") > chunk)
           .select(*cols, "_first", "_copies",
                   F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_copies") - 1,
                                        F.lit(chunk).cast("bigint"))).alias("_from"))
           .repartition(F.xxhash64("_first", "_from"))
           .select(*cols, (F.col("_first") + F.col("_from")).alias("_first"),
                   F.least(F.lit(chunk).cast("bigint"),
                           F.col("_copies") - F.col("_from")).alias("_n")))
    expanded = small.unionByName(big).select(
        *cols, F.explode(F.sequence(F.col("_first"), F.col("_first") + F.col("_n") - 1))
        .alias(id_col))
    return expanded.select(id_col, *cols)


def max_id(df: DataFrame, id_col: str) -> int:
    """Greatest stored id, 0 for an empty table (one scalar to the driver)."""
    value = df.agg(F.max(id_col)).first()[0]
    return int(value) if value is not None else 0
