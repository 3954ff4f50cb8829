"""Readers for raw JSON deliveries stored as files below a prefix.

Both read every file at any depth (``recursiveFileLookup``), so dated
sub-folders such as ``log_data/2020/01/`` are found without partition
discovery.

* activity-log files: one JSON object per line, returned as
  (path, line_no, text) with 1-based line numbers;
* song files: one JSON document per file, returned as (path, body,
  modified_at).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _lines(files: DataFrame) -> DataFrame:
    """Split whole-file text into numbered lines; a final newline ends the last line."""
    body = F.regexp_replace(F.col("value"), r"\r?\n$", "")
    return files.select(F.col("_metadata.file_path").alias("path"),
                        F.posexplode(F.split(body, r"\r?\n")).alias("pos", "text")).select(
        "path", (F.col("pos") + 1).cast("int").alias("line_no"), "text")


def event_lines_from_folder(spark: SparkSession, prefix: str) -> DataFrame:
    """(path, line_no, text) for every line of every file below ``prefix``.

    Each file is read whole so its lines keep their numbers; log files are
    written per day and shard, which keeps every file far below task memory.
    """
    files = spark.read.text(prefix, wholetext=True, recursiveFileLookup=True)
    return _lines(files)


def event_lines_stream(spark: SparkSession, prefix: str, files_per_batch: int | None = None):
    """The same rows as ``event_lines_from_folder`` as a stream of newly arriving files."""
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _lines(reader.text(prefix, wholetext=True, recursiveFileLookup=True))


def song_files_from_folder(spark: SparkSession, prefix: str) -> DataFrame:
    """(path, body, modified_at) for every file below ``prefix``, body decoded as UTF-8."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(prefix))
    return files.select("path", F.decode(F.col("content"), "UTF-8").alias("body"),
                        F.col("modificationTime").alias("modified_at"))
