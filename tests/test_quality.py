"""Quality reports that depend on stored order, against plain-Python versions."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
from encore.plans import quality
from tests.compare import assert_same_rows, rows_of


def test_late_events_match_a_sequential_scan(spark, small):
    rows = pq.read_table(os.path.join(small, "listen_events.parquet")).to_pylist()
    expected, seen = [], None
    for r in rows:
        if r["ts"] is not None and seen is not None and r["ts"] < seen - 3_600_000:
            expected.append((r["sessionId"], r["iteminSession"], r["userId"], r["ts"],
                             seen - r["ts"]))
        if r["ts"] is not None:
            seen = r["ts"] if seen is None else max(seen, r["ts"])
    assert expected
    assert_same_rows(rows_of(quality.late_event_report(spark, small)), expected, "late")
