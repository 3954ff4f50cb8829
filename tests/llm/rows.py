"""Small made-up documents with odd rows, shared by the tests of this folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LONG = "word " * 30_000 + "x" * 20_000
TEXTS = [
    (1, "The quick brown fox jumps over the lazy dog near the river bank today."),
    (2, "the quick  brown fox jumps over\nthe lazy dog near the river bank today."),
    (2, "the quick  brown fox jumps over\nthe lazy dog near the river bank today."),
    (3, None), (4, ""), (5, " \t\n"), (6, LONG), (None, "no id here"), (None, None),
    (7, "Grüße aus Köln, ça va? ¿Qué tal? 你好 😀 <|endoftext|> it's I'LL 123 x²"),
    (8, "one"), (9, "One"), (10, "tab\tand\x0bodd\x0cblanks\r\nhere"),
]
# Names that the operators use for columns of their own.
SCHEMA = ("doc_id bigint, text string, id string, size int, _file string, _row string, "
          "kept int, score string, label int, n_chars bigint, `key` string")


def documents(spark: SparkSession, texts: list[tuple[int | None, str | None]] = TEXTS) -> DataFrame:
    rows = [(i, t, "a", 1, "f", "r", 0, "s", 9, -1, None) for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA)
