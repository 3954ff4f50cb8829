"""Stored tables: the input folder of Parquet tables and the warehouse folder.

An input folder holds one Parquet file (or folder) per table, named
``<table>.parquet``.  The warehouse is a folder with one Parquet folder per
table; it needs no metastore, so any job on any cluster can open it by path.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.schemas import TableSpec


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` of an input folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def with_stored_order(df: DataFrame) -> DataFrame:
    """Add the stored order of each row: ``_file`` (file path) and ``_row`` (index in file)."""
    return df.select("*", F.col("_metadata.file_path").alias("_file"),
                     F.col("_metadata.row_index").alias("_row"))


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select and cast ``df`` to ``schema``'s columns, by name and in order."""
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def _new_id() -> str:
    return uuid.uuid4().hex[:12]


MANIFEST = "_manifest"
_MANIFEST_SCHEMA = "seq bigint, generation string, table_name string, folder string, schema string"


def _missing(err: Exception) -> bool:
    return "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err)


class Warehouse:
    """A folder of Parquet tables, addressed by table name.

    Tables live in a generation folder below ``root``.  Nothing is ever
    deleted: ``reset`` starts a new, empty generation, ``drop`` forgets a
    table, and ``replace`` writes a new folder and then points the table at it,
    so readers see either the old or the new table, never a half-written one.
    Old folders stay for the operator's retention policy to clear.

    Every change of a table's folder is appended to a small manifest table
    (``root/_manifest``), so ``Warehouse.open`` in a later job finds the
    current generation and its tables.  One job changes a warehouse's tables
    at a time, as in a scheduled load; concurrent writers would need a table
    format with transactions.
    """

    def __init__(self, spark: SparkSession, root: str, generation: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.generation = generation or f"gen-{_new_id()}"
        self._paths: dict[str, str] = {}
        self._schemas: dict[str, T.StructType] = {}
        self._pending: list[tuple] | None = None

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> "Warehouse":
        """The warehouse at ``root`` as its last run left it (latest generation)."""
        try:
            rows = spark.read.parquet(f"{root.rstrip('/')}/{MANIFEST}").collect()
        except Exception as err:
            if _missing(err):
                raise FileNotFoundError(f"no warehouse at {root}") from err
            raise
        starts = [r for r in rows if r["table_name"] is None]
        if not starts:
            raise FileNotFoundError(f"no warehouse at {root}")
        generation = max(starts, key=lambda r: r["seq"])["generation"]
        warehouse = cls(spark, root, generation)
        for r in sorted((r for r in rows if r["generation"] == generation
                         and r["table_name"] is not None), key=lambda r: r["seq"]):
            if r["folder"] is None:
                warehouse._paths.pop(r["table_name"], None)
                warehouse._schemas.pop(r["table_name"], None)
            else:
                warehouse._paths[r["table_name"]] = r["folder"]
                if r["schema"]:
                    warehouse._schemas[r["table_name"]] = T.StructType.fromJson(
                        json.loads(r["schema"]))
        return warehouse

    def _record(self, table: str | None, folder: str | None,
                schema: T.StructType | None = None) -> None:
        row = (time.time_ns(), self.generation, table, folder,
               json.dumps(schema.jsonValue()) if schema is not None else None)
        if self._pending is not None:
            self._pending.append(row)
        else:
            self._write_manifest([row])

    def _write_manifest(self, rows: list[tuple]) -> None:
        if rows:
            self.spark.createDataFrame(rows, _MANIFEST_SCHEMA).coalesce(1).write.mode(
                "append").parquet(f"{self.root}/{MANIFEST}")

    @contextmanager
    def batch(self):
        """Record several table changes with one manifest write, once all have succeeded.

        Until then other jobs see the tables as they were, and after an error so does this one.
        A batch within another is part of it.
        """
        if self._pending is not None:
            yield self
            return
        self._pending = []
        try:
            yield self
        except BaseException:
            self._pending = None
            self.reload()
            raise
        rows, self._pending = self._pending, None
        self._write_manifest(rows)

    def reload(self) -> None:
        """Go back to the tables that the manifest names; without a manifest, to none."""
        try:
            last = Warehouse.open(self.spark, self.root)
        except FileNotFoundError:
            self.reset()
        else:
            self.generation, self._paths, self._schemas = (
                last.generation, last._paths, last._schemas)

    def path(self, name: str) -> str:
        return self._paths.get(name, f"{self.root}/{self.generation}/{name}")

    def reset(self) -> None:
        """Start an empty generation; every table is gone from this warehouse's view."""
        self.generation = f"gen-{_new_id()}"
        self._paths = {}
        self._schemas = {}
        self._record(None, None)

    def exists(self, name: str) -> bool:
        try:
            self.spark.read.parquet(self.path(name)).schema
            return True
        except Exception as err:  # missing folder or no readable files
            if _missing(err):
                return name in self._schemas
            raise

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """Read a table; a created table that holds no rows yet reads as empty."""
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        try:
            return reader.parquet(self.path(name))
        except Exception as err:
            if _missing(err) and name in self._schemas:
                return self.spark.createDataFrame([], schema or self._schemas[name])
            raise

    def create(self, spec: TableSpec) -> None:
        """Create ``spec`` as an empty table in a fresh folder.

        The folder is written with the first rows; until then the table reads
        as empty with its declared schema, so creating tables costs no job.
        """
        self._paths[spec.name] = f"{self.root}/{self.generation}/{spec.name}-{_new_id()}"
        self._schemas[spec.name] = spec.schema
        self._record(spec.name, self._paths[spec.name], spec.schema)

    def drop(self, name: str) -> None:
        """Forget a table (its files stay); a later ``create_as`` may reuse the name."""
        self._paths[name] = f"{self.root}/{self.generation}/{name}-dropped-{_new_id()}"
        self._schemas.pop(name, None)
        self._record(name, None)

    def create_as(self, df: DataFrame, name: str) -> None:
        """Save a query result as a new table; fail if the table exists."""
        if self.exists(name):
            raise RuntimeError(f"table {name} already exists")
        df.write.mode("errorifexists").parquet(self.path(name))
        if self.path(name) != f"{self.root}/{self.generation}/{name}":
            self._record(name, self.path(name))

    def append(self, df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> None:
        writer = df.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))

    def append_partition(self, df: DataFrame, name: str, column: str, value: str) -> None:
        """Append ``df`` into the ``column=value`` partition folder of table ``name``.

        Each partition is its own output folder, so jobs appending different
        partitions at the same time never share a commit directory.
        """
        df.drop(column).write.mode("append").parquet(f"{self.path(name)}/{column}={value}")

    def replace(self, df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> None:
        """Write ``df`` as the new content of ``name``, switching over only once written."""
        target = f"{self.root}/{self.generation}/{name}-{_new_id()}"
        df.write.mode("errorifexists").partitionBy(*partition_by).parquet(target)
        self._paths[name] = target
        self._record(name, target)

    def superseded(self, names: Sequence[str]) -> list[str]:
        """Folders that once held the named tables, in any generation, and no longer do."""
        rows = self.spark.read.parquet(f"{self.root}/{MANIFEST}").select("table_name", "folder")
        current = {self.path(name) for name in names}
        return sorted({r["folder"] for r in rows.collect() if r["table_name"] in names and r["folder"]}
                      - current)

    def count(self, name: str) -> int:
        return self.read(name).count()
