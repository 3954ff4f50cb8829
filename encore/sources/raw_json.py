"""Parse raw JSON deliveries into typed staging rows, and say why bad ones fail.

Activity-log files hold one JSON object per line and are mapped to columns
through a JSON path list (the n-th path fills the n-th column).  Song files
hold one JSON object per file, mapped by top-level key name.  Each input is
parsed once with ``try_parse_json`` (a JVM expression); a line or file is

* empty (blank): it gives nothing and is not counted;
* good: exactly one JSON object whose values convert to the column types;
* bad, with the first reason that applies: ``multiple_values``, ``not_json``,
  ``not_object``, ``bad_type``, ``too_long``.

Only the (rare) inputs that do not parse are looked at in Python, to tell
several concatenated values from broken text.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.functions import json_values as jv
from encore.schemas import STAGING_EVENTS, STG_EVENTS, STG_SONGS

GOOD = "good"
EMPTY = "empty"


def _reason_udf():
    """Build the reason helper as a self-contained function: it is shipped to the
    Python workers by value, so they need only pandas and json, not this package."""

    def unparsable_reason(texts: pd.Series) -> pd.Series:
        decoder = json.JSONDecoder()

        def reason(text: str) -> str:
            pos, values, end = 0, 0, len(text)
            while True:
                while pos < end and text[pos].isspace():
                    pos += 1
                if pos == end:
                    return "multiple_values" if values >= 2 else "not_json"
                try:
                    _, pos = decoder.raw_decode(text, pos)
                except ValueError:
                    return "not_json"
                values += 1

        return texts.map(reason)

    return F.pandas_udf(unparsable_reason, T.StringType())


def unparsable_reason(text):
    """``multiple_values`` when the text is two or more complete JSON values, else ``not_json``."""
    return _reason_udf()(text)


UNPARSED = "unparsed"


# Closes the array that a text is read into; no text ends with it by chance.
_END = "end-of-the-only-value"


def with_single_value(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add ``name``: the parsed value when ``text`` is exactly one JSON value, else NULL.

    The parser stops after the first value, whatever follows.  So the text is parsed once as
    the first element of an array that a marker closes, and the marker must come second.  Of
    a key that an object repeats, the last value counts; Spark reads that choice from the
    session when the plan runs, so it is left on.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    df = df.withColumn("_array", F.try_parse_json(
        F.concat(F.lit("["), F.col(text), F.lit(f',"{_END}"]'))))
    second = F.try_variant_get("_array", "$[1]", "string")
    return df.withColumn(name, F.when(second == _END, F.try_variant_get(
        F.col("_array"), "$[0]", "variant"))).drop("_array")


def _classify(text: Column, parsed: Column, bad_type: Column, too_long: Column) -> Column:
    is_object = F.try_variant_get(parsed, "$", "struct<_probe:int>").isNotNull()
    return (F.when(jv.is_blank(text), F.lit(EMPTY))
            .when(parsed.isNull(), F.lit(UNPARSED))
            .when(~is_object, F.lit("not_object"))
            .when(bad_type, F.lit("bad_type"))
            .when(too_long, F.lit("too_long"))
            .otherwise(F.lit(GOOD)))


def _if_bad(text: str, outcome: Column) -> Column:
    """The text of a bad input; good ones needn't be stored a second time."""
    return F.when(~outcome.isin(GOOD, EMPTY), F.col(text)).alias(text)


def with_reasons(parsed: DataFrame, text_col: str) -> DataFrame:
    """Replace the ``unparsed`` outcome by ``multiple_values`` or ``not_json``.

    Only those rows pass through Python; call it on a stored parse result so
    the parse itself is not repeated.
    """
    unparsed = parsed.where(F.col("outcome") == UNPARSED).withColumn(
        "outcome", unparsable_reason(F.col(text_col)))
    return parsed.where(F.col("outcome") != UNPARSED).unionByName(unparsed)


def _typed_columns(df: DataFrame, keep: list[str],
                   sources: list[tuple[str, str, T.DataType]]) -> DataFrame:
    """Evaluate sub-values, then their kinds, then typed values, one projection each.

    ``sources`` lists (output column, JSON path, type).  Separate projections
    keep Spark from evaluating a variant extraction once per reference.
    """
    subs = [jv.variant_at(F.col("_v"), path).alias(f"_s{i}") for i, (_, path, _) in
            enumerate(sources)]
    df = df.select(*keep, "_v", *subs)
    meta = []
    for i in range(len(sources)):
        sub = F.col(f"_s{i}")
        meta += [jv.kind_of(sub).alias(f"_k{i}"),
                 F.try_variant_get(sub, "$", "string").alias(f"_t{i}")]
    df = df.select(*keep, "_v", *[f"_s{i}" for i in range(len(sources))], *meta)
    values, flags = [], []
    for i, (name, _, data_type) in enumerate(sources):
        value, bad = jv.coerce(F.col(f"_s{i}"), data_type, F.col(f"_k{i}"), F.col(f"_t{i}"))
        values.append(value.alias(name))
        flags.append(bad.alias(f"_b{i}"))
    df = df.select(*keep, "_v", *values, *flags)
    bad_type = F.lit(False)
    for i in range(len(sources)):
        bad_type = bad_type | F.col(f"_b{i}")
    return df.withColumn("_bad_type", bad_type).drop(*[f"_b{i}" for i in range(len(sources))])


def check_path_list(json_paths: Sequence[str], schema: T.StructType = STG_EVENTS) -> list[str]:
    """Reject a JSON path list whose length differs from the column count, before reading."""
    paths = list(json_paths)
    if len(paths) != len(schema.fields):
        raise ValueError(
            f"JSON path list has {len(paths)} entries for {len(schema.fields)} columns")
    return paths


def read_path_list(paths_table: DataFrame, schema: T.StructType = STG_EVENTS) -> list[str]:
    """The JSON path list from a (pos, path) table, ordered by pos.

    The list is a small configuration file; at most one more row than there are
    columns is read before the length check rejects it.
    """
    rows = paths_table.orderBy("pos").select("path").limit(len(schema.fields) + 1).collect()
    return check_path_list([r[0] for r in rows], schema)


def read_path_file(spark, path: str, schema: T.StructType = STG_EVENTS) -> list[str]:
    """The JSON path list from a file holding ``{"jsonpaths": ["$['artist']", ...]}``.

    The file is a small configuration document; its list is checked against the
    column count before any data is read.
    """
    doc = spark.read.text(path, wholetext=True)
    parsed = doc.select(F.from_json(F.col("value"), "struct<jsonpaths: array<string>>")
                        .alias("d")).select("d.jsonpaths").limit(2).collect()
    if len(parsed) != 1 or parsed[0][0] is None:
        raise ValueError(f"{path} holds no jsonpaths list")
    return check_path_list(parsed[0][0], schema)


def parse_event_lines(lines: DataFrame, json_paths: Sequence[str],
                      schema: T.StructType = STG_EVENTS,
                      max_bytes: dict[str, int] | None = None) -> DataFrame:
    """Parse (path, line_no, text) rows through ``json_paths``.

    Returns path, line_no, text (NULL unless the line is bad), outcome (good,
    empty, unparsed or a bad reason) and the staging columns (NULL unless good).
    """
    paths = check_path_list(json_paths, schema)
    widths = STAGING_EVENTS.max_bytes if max_bytes is None else max_bytes
    keep = ["path", "line_no", "text"]
    parsed = with_single_value(lines.select(*keep), "text", "_v")
    sources = [(f.name, path, f.dataType) for path, f in zip(paths, schema.fields)]
    typed = _typed_columns(parsed, keep, sources)
    too_long = F.lit(False)
    for name, width in widths.items():
        too_long = too_long | F.coalesce(F.octet_length(F.col(name)) > width, F.lit(False))
    outcome = _classify(F.col("text"), F.col("_v"), F.col("_bad_type"), too_long)
    good = outcome == GOOD
    return typed.select("path", "line_no", _if_bad("text", outcome), outcome.alias("outcome"),
                        *[F.when(good, F.col(f.name)).alias(f.name) for f in schema.fields])


# Song files map top-level keys to columns of the same name; coordinates keep
# their number text exactly as written.
_COORDINATES = ("artist_latitude", "artist_longitude")


def parse_song_files(files: DataFrame, schema: T.StructType = STG_SONGS) -> DataFrame:
    """Parse (path, body) rows: one JSON object per file, keys matched by name.

    Returns path, body (NULL unless the file is bad), outcome and the staging
    columns (NULL unless good).
    """
    keep = ["path", "body"]
    parsed = with_single_value(files.select(*keep, jv.numbers_as_text(
        F.col("body"), _COORDINATES).alias("_text")), "_text", "_v")
    sources = [(f.name, f"$['{f.name}']", f.dataType) for f in schema.fields]
    typed = _typed_columns(parsed, keep, sources)
    outcome = _classify(F.col("body"), F.col("_v"), F.col("_bad_type"), F.lit(False))
    good = outcome == GOOD
    return typed.select("path", _if_bad("body", outcome), outcome.alias("outcome"),
                        *[F.when(good, F.col(f.name)).alias(f.name) for f in schema.fields])


def good_rows(parsed: DataFrame, schema: T.StructType) -> DataFrame:
    return parsed.where(F.col("outcome") == GOOD).select(*[f.name for f in schema.fields])


def bad_rows(parsed: DataFrame) -> DataFrame:
    """Inputs that are neither good nor empty (reasons of unparsable ones still unresolved)."""
    return parsed.where(~F.col("outcome").isin(GOOD, EMPTY))
