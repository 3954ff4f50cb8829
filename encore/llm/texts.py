"""Helpers shared by the text operators: storage, slices of a batch, word hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Characters of text handled at once by a worker: bounds what it holds beside its caches.
SLICE_CHARS = 2_000_000
# Rows that travel to a worker at once; texts are far longer than Spark's default allows for.
BATCH_ROWS = 1_000

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


def text_of(df: DataFrame, column: str = "text") -> Column:
    """The text column, NULL read as the empty text."""
    return F.coalesce(df[column].cast("string"), F.lit(""))


def send_few_rows(spark: SparkSession) -> None:
    """Have this session hand rows to Python workers in batches that suit texts."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= BATCH_ROWS:
        spark.conf.set(key, str(BATCH_ROWS))


def broadcast_if_small(stored: DataFrame, most_rows: int) -> DataFrame:
    """A stored table, marked for broadcast if it has at most ``most_rows`` rows; a larger one
    is left to a shuffled join."""
    return F.broadcast(stored) if stored.limit(most_rows + 1).count() <= most_rows else stored


def storage(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri[5:].lstrip("/")
    return fs.FileSystem.from_uri(uri) if "://" in uri else (fs.LocalFileSystem(), uri)


def slices(batch: pa.RecordBatch, column: str = "text",
           budget: int = SLICE_CHARS) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Cut a batch into runs of rows holding about ``budget`` characters of text each
    (a longer text is a run of its own), with the texts as Python strings."""
    texts = batch.column(batch.schema.get_field_index(column)).to_pylist()
    start = held = 0
    for i, text in enumerate(texts):
        if i > start and held + len(text) > budget:
            yield batch.slice(start, i - start), texts[start:i]
            start, held = i, 0
        held += len(text)
    if start < len(texts):
        yield batch.slice(start), texts[start:]
    # Workers live on between tasks: give back what Arrow would keep for later batches.
    pa.default_memory_pool().release_unused()


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every bit depends on every other."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class WordHasher:
    """64-bit hashes of all words of many texts at once.

    A word is a run of bytes other than space and 0x09-0x0D, with A-Z lower-cased.  It
    hashes as a polynomial of its bytes: prefix sums over the whole slice give every word's
    value in a few array operations, without a Python object for each word.
    """

    def __init__(self) -> None:
        self.powers = self.inverse = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if len(self.powers) < n:
            size = 1 << max(16, n.bit_length())
            for name, base in (("powers", _BASE), ("inverse", pow(_BASE, -1, 1 << 64))):
                steps = np.full(size, base & _MASK, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The words' hashes in order, and for each text where its words begin (one entry
        more than texts)."""
        parts = [t.encode("utf-8", "surrogatepass") for t in texts]
        data = np.frombuffer(b" ".join(parts) + b" ", np.uint8)
        self._grow(len(data) + 1)
        upper = (data >= 65) & (data <= 90)
        data = np.where(upper, data + 32, data).astype(np.uint8)
        blank = (data == 32) | ((data >= 9) & (data <= 13))
        edges = np.flatnonzero(np.diff(blank.astype(np.int8), prepend=1))
        begin, end = edges[::2], edges[1::2]
        # Each byte counts from 1, so that words of zero bytes differ by their length.
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.powers[:len(data)], out=sums[1:])
        hashes = mix((sums[end] - sums[begin]) * self.inverse[begin])
        starts = np.cumsum([0, *(len(p) + 1 for p in parts)])
        return hashes, np.searchsorted(begin, starts)
