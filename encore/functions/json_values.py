"""Typed values out of parsed JSON (Spark ``variant``), with a flag for values
that do not convert.

Rules, the same for every feed:

* text columns take JSON strings as written; numbers and booleans take their
  JSON text; objects and arrays do not convert;
* integer columns take integral numbers (a zero fraction such as ``1.0`` is
  fine) or digit strings, within the column type's range;
* double columns take numbers or numeric strings;
* a missing key or JSON ``null`` gives NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_DIGITS = r"^[+-]?[0-9]+$"
_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
# Text of a parsed JSON number that is integral: "12", "-3", or "1000.0" for 1e3.
_INTEGRAL_NUMBER = r"^-?[0-9]+([.]0+)?$"


def variant_at(v: Column, path: str) -> Column:
    """The JSON value at ``path`` (``$['key']`` or ``$.key``) as a variant; NULL if missing."""
    return F.try_variant_get(v, path, "variant")


def kind_of(sub: Column) -> Column:
    """JSON kind of a variant: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN, VOID, OBJECT..."""
    return F.schema_of_variant(sub)


def _numeric(kind: Column) -> Column:
    return kind.isin("BIGINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")


def coerce(sub: Column, data_type: T.DataType, kind: Column | None = None,
           as_text: Column | None = None) -> tuple[Column, Column]:
    """``(value, bad)`` for one JSON value and its declared column type.

    ``kind`` and ``as_text`` may be passed in as already computed columns so
    that the caller evaluates them once per value.  Numbers are converted from
    the value's normalised text (a parsed ``1.0`` reads ``1``), which costs a
    string cast instead of a variant cast.
    """
    kind = kind_of(sub) if kind is None else kind
    as_text = F.try_variant_get(sub, "$", "string") if as_text is None else as_text
    if isinstance(data_type, T.StringType):
        bad = kind.startswith("OBJECT") | kind.startswith("ARRAY")
        return F.when(~bad, as_text), F.coalesce(bad, F.lit(False))
    if isinstance(data_type, (T.IntegerType, T.LongType)):
        name = "int" if isinstance(data_type, T.IntegerType) else "bigint"
        integral = F.regexp_replace(as_text, r"\.0+$", "")
        # Other notations, such as 1.5e12: exact as a decimal, without a fraction.
        exact = as_text.try_cast("decimal(38,9)")
        scientific = F.when((exact % 1 == 0) & (exact.cast("double") == as_text.try_cast("double")),
                            exact.try_cast(name))
        from_number = F.when(as_text.rlike(_INTEGRAL_NUMBER), integral.try_cast(name)).otherwise(
            scientific)
        from_text = F.when(as_text.rlike(_DIGITS), as_text.try_cast(name))
        value = (F.when(_numeric(kind), from_number)
                 .when(kind == "STRING", from_text))
    elif isinstance(data_type, T.DoubleType):
        trimmed = F.trim(as_text)
        from_text = F.when(trimmed.rlike(_NUMBER), trimmed.try_cast("double"))
        value = (F.when(_numeric(kind), as_text.try_cast("double"))
                 .when(kind == "STRING", from_text))
    else:
        raise TypeError(f"no JSON coercion for {data_type}")
    present = sub.isNotNull() & (kind != "VOID")
    bad = present & value.isNull()
    return value.cast(data_type), F.coalesce(bad, F.lit(False))


def numbers_as_text(source: Column, keys: Sequence[str]) -> Column:
    """JSON text with the numbers of some keys put in quotes, wherever those keys occur.

    Parsing rewrites numbers (``26.18960`` becomes ``26.1896``) but keeps strings, so a value
    then reads exactly as written.  Text that isn't valid JSON doesn't become so.
    """
    number = r"-?(?:0|[1-9][0-9]*)(?:[.][0-9]+)?(?:[eE][+-]?[0-9]+)?"
    return F.regexp_replace(
        source, rf'("(?:{"|".join(keys)})"\s*:\s*)({number})(?=\s*[,}}])', '$1"$2"')


def is_blank(text: Column) -> Column:
    return F.coalesce(text.rlike(r"^\s*$"), F.lit(True))
