"""Columns that determine others: functional dependencies with few exceptions.

Sets of columns are tried by size.  Once a set determines a column, no larger set that contains
it is tried for that column, so only the smallest rules are found and most sets are never
looked at.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.session import materialize

# Rules tried in one job.
_AT_ONCE = 60
# A rule is first tried on the rows of one in so many determinant values.
_FIRST_TRIED = 4


def _exceptions(rows: DataFrame, rules: list[tuple[tuple[str, ...], str]], every: int = 1) -> list[int]:
    """For each rule, the fewest rows to remove so that it is true of the rest.

    Of the rows that are equal in the determinants, those with the most frequent dependent stay.
    With ``every``, only one in so many determinant values is looked at, with all its rows, so
    the whole table has at least as many exceptions.
    """
    tried = F.explode(F.array(*[F.struct(
        F.lit(i).alias("rule"), F.xxhash64(F.lit(i), *known).alias("known"),
        F.col(dependent).alias("value"))
        for i, (known, dependent) in enumerate(rules)]))
    broken = (rows.select(tried.alias("t")).where(F.pmod("t.known", F.lit(every)) == 0)
              .groupBy("t.rule", "t.known", "t.value").agg(F.count(F.lit(1)).alias("n"))
              .groupBy("rule", "known").agg((F.sum("n") - F.max("n")).alias("n"))
              .groupBy("rule").agg(F.sum("n").alias("n")))
    found = {r["rule"]: r["n"] for r in broken.collect()}
    return [found.get(i, 0) for i in range(len(rules))]


def _surely(known: tuple[str, ...], dependent: str, least: dict, found: list) -> int:
    """Exceptions that a rule has at least, judging by the smaller rules already counted.

    Rows that break neither "the rest determines x" nor "the rest and x determine the dependent"
    don't break "the rest determines the dependent" either.
    """
    bounds = [0]
    for x in known:
        rest = tuple(c for c in known if c != x)
        told = [n for k, d, n in found if d == x and set(k) <= set(rest)]
        if told:
            bounds.append(least.get((rest, dependent), 0) - min(told))
    return max(bounds)


def column_rules(table: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Smallest sets of columns that determine another: determinants, dependent, exceptions.

    A rule says that rows equal in all determinants are equal in the dependent.  It holds if at
    most the share ``tolerance`` of the distinct rows must be removed to make it true, and is
    given if none of its determinants can be spared.  NULL equals NULL; a column with one value
    throughout needs no determinant.  Each rule tried costs a pass over the distinct rows, so
    this is for dimension tables rather than logs.  Values are compared by 64-bit hashes, which
    keeps what is shuffled small; most rules that don't hold are told by a part of the rows.
    """
    spark, columns = table.sparkSession, table.columns
    rows = materialize(table.distinct().select(*[F.xxhash64(F.col(c).cast("string")).alias(c) for c in columns]))
    total = rows.count()
    found: list[tuple[list[str], str, int]] = []
    least: dict[tuple[tuple[str, ...], str], int] = {}
    for size in range(len(columns) if total else 0):
        rules = [(known, dependent) for known in combinations(columns, size) for dependent in columns
                 if dependent not in known
                 and not any(d == dependent and set(k) <= set(known) for k, d, _ in found)]
        if not rules:
            break
        least |= {rule: _surely(*rule, least, found) for rule in rules}
        rules = [rule for rule in rules if least[rule] <= tolerance * total]
        held = []
        for start in range(0, len(rules), _AT_ONCE):
            part = rules[start:start + _AT_ONCE]
            for every in (_FIRST_TRIED, 1):
                counted = list(zip(part, _exceptions(rows, part, every) if part else []))
                least |= dict(counted)
                part = [rule for rule, n in counted if n <= tolerance * total]
            held += [(list(known), dependent, n) for (known, dependent), n in counted
                     if n <= tolerance * total]
        found += held
    return spark.createDataFrame(found, "determinants array<string>, dependent string, exceptions bigint")
