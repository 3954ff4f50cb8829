"""Column rules against trying every set of columns in plain Python."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import pytest

from encore.operators import column_rules
from encore.sources.tables import read_table


def plain_rules(rows, columns, tolerance=0.01):
    rows, found = set(rows), {}
    for size in range(len(columns)):
        for known in combinations(range(len(columns)), size):
            for value in set(range(len(columns))) - set(known):
                if any(v == value and set(k) < set(known) for k, v in found):
                    continue
                best = {}
                for (key, _), n in Counter((tuple(r[i] for i in known), r[value]) for r in rows).items():
                    best[key] = max(best.get(key, 0), n)
                exceptions = len(rows) - sum(best.values())
                if rows and exceptions <= tolerance * len(rows):
                    found[known, value] = exceptions
    return {(tuple(columns[i] for i in k), columns[v]): n for (k, v), n in found.items()}


@pytest.mark.parametrize("which", ["small", "odd"])
def test_equals_trying_every_set(spark, request, which):
    catalog = read_table(spark, request.getfixturevalue(which), "song_catalog")
    found = column_rules.column_rules(catalog).collect()
    expected = plain_rules([tuple(r) for r in catalog.collect()], catalog.columns)
    assert {(tuple(r["determinants"]), r["dependent"]): r["exceptions"] for r in found} == expected
    assert len(found) == len(expected) > 5 and ((), "num_songs") in expected


def test_nulls_and_empty_tables(spark):
    rows = [(None, 1, "x"), (None, 1, "y"), ("a", 2, "x"), ("b", 2, None), ("b", 2, None)]
    table = spark.createDataFrame(rows, "a string, b int, c string")
    found = column_rules.column_rules(table, 0.0).collect()
    assert {(tuple(r[0]), r[1]): r[2] for r in found} == plain_rules(rows, ["a", "b", "c"], 0.0)
    assert column_rules.column_rules(table.limit(0)).count() == 0


def test_most_sets_are_ruled_out_uncounted(spark, small, monkeypatch):
    counted, count = [], column_rules._exceptions
    monkeypatch.setattr(column_rules, "_exceptions", lambda rows, rules, every=1: (
        counted.extend(rules if every == 1 else []), count(rows, rules, every))[1])
    catalog = read_table(spark, small, "song_catalog")
    assert column_rules.column_rules(catalog).count() > 5
    assert len(counted) < 200
