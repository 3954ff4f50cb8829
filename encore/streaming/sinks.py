"""Idempotent micro-batch sinks for ``foreachBatch``.

Each attempt to write a micro-batch goes to a folder of its own, and one small row, appended
last, commits it.  A batch that was stopped halfway is written again from the start after a
restart, and one that was committed is skipped, so together with the stream's checkpoint each
row counts exactly once.  Readers see committed attempts only.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COL = "batch_id"
ATTEMPT_COL = "attempt"


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def batch_written(spark: SparkSession, path: str, batch_id: int) -> bool:
    """Whether a micro-batch is committed."""
    commits = _stored(spark, f"{path}/commits")
    return commits is not None and not commits.where(F.col(BATCH_COL) == batch_id).isEmpty()


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Store one micro-batch unless it is already committed."""
    spark = df.sparkSession
    if batch_written(spark, path, batch_id):
        return
    attempt = f"a{uuid.uuid4().hex}"
    df.write.parquet(f"{path}/rows/{BATCH_COL}={batch_id}/{ATTEMPT_COL}={attempt}")
    commit = spark.range(1).select(F.lit(batch_id).cast("bigint").alias(BATCH_COL),
                                   F.lit(attempt).alias(ATTEMPT_COL))
    commit.coalesce(1).write.mode("append").parquet(f"{path}/commits")


def batch_writer(path: str, transform: Callable[[DataFrame, int], DataFrame] | None = None):
    """A ``foreachBatch`` function writing (optionally transformed) batches to ``path``."""
    def write(df: DataFrame, batch_id: int) -> None:
        out = transform(df, batch_id) if transform else df
        write_batch(out, path, batch_id)
    return write


def numbered_batches(spark: SparkSession, path: str) -> DataFrame | None:
    """All committed rows with the number of their batch; None before the first commit."""
    commits = _stored(spark, f"{path}/commits")
    if commits is None:
        return None
    rows = spark.read.parquet(f"{path}/rows").withColumn(
        BATCH_COL, F.col(BATCH_COL).cast("bigint"))
    return rows.join(commits, [BATCH_COL, ATTEMPT_COL], "left_semi").drop(ATTEMPT_COL)


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """All committed rows, without the batch column; none, with ``schema``, before the first."""
    rows = numbered_batches(spark, path)
    if rows is not None:
        return rows.drop(BATCH_COL)
    if schema is None:
        raise FileNotFoundError(f"no batch is committed in {path}")
    return spark.createDataFrame([], schema)
