"""Frequent page sequences against level-wise counting in plain Python."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from encore import schemas
from encore.operators import activity
from encore.sources.tables import read_table


def goes_through(pages, sequence):
    rest = iter(pages)
    return all(page in rest for page in sequence)


def plain_sequences(events, share):
    rows = {(r["sessionId"], r["iteminSession"], r["page"]) for r in events.collect()}
    sessions = {}
    for session, _, page in sorted(rows, key=str):
        sessions.setdefault(session, [])
    for session, _, page in sorted(rows, key=lambda r: (r[0], r[1])):
        if page != "NextSong":
            sessions[session].append(page)
    least = math.ceil(share * len(sessions) - 1e-9)
    pages = [(p,) for p, n in Counter(p for s in sessions.values() for p in set(s)).items() if n >= least]
    found, level = {}, pages
    while level:
        counts = {c: sum(goes_through(s, c) for s in sessions.values()) for c in level}
        level = {c: n for c, n in counts.items() if n >= least}
        found |= level
        level = [c + p for c in level for p in pages]
    return found


@pytest.mark.parametrize("which", ["small", "odd"])
def test_equals_plain_counting(spark, request, which):
    events = read_table(spark, request.getfixturevalue(which), "listen_events")
    rows = activity.frequent_page_sequences(events, share=0.08).collect()
    expected = plain_sequences(events, 0.08)
    assert len(rows) == len(expected) > 10 and max(map(len, expected)) > 1
    assert {tuple(r["pages"]): r["sessions"] for r in rows} == expected


def test_only_plays_or_nothing(spark):
    row = tuple({"sessionId": 1, "iteminSession": 0, "page": "NextSong"}.get(n)
                for n in schemas.STG_EVENTS.names)
    events = spark.createDataFrame([row], schemas.STG_EVENTS)
    assert activity.frequent_page_sequences(events).count() == 0
    assert activity.frequent_page_sequences(events.limit(0)).count() == 0
