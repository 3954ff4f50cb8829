"""Changes that song files would make, against a comparison in plain Python."""

from __future__ import annotations

import pytest

from encore.operators.quality import COORDINATES
from encore.plans import warehouse as jobs
from encore.sources import raw_json
from encore.sources.tables import read_table


def same(column, a, b):
    if column in COORDINATES and a is not None and b is not None:
        try:
            return float(a) == float(b)
        except ValueError:
            pass
    return a == b


@pytest.mark.parametrize("which", ["small", "odd"])
def test_equals_plain_comparison(spark, request, which):
    folder = request.getfixturevalue(which)
    known = {}
    catalog = read_table(spark, folder, "song_catalog")
    for r in catalog.collect():
        known.setdefault(r["song_id"], []).append(r)
    columns = [c for c in catalog.columns if c != "song_id"]
    files = read_table(spark, folder, "song_json_files").select("path", "body")
    expected = {}
    for r in raw_json.parse_song_files(files).where("outcome = 'good'").collect():
        if r["song_id"] is None:
            continue
        rows = known.get(r["song_id"], [])
        changed = [c for c in columns if rows and not any(same(c, r[c], k[c]) for k in rows)]
        expected[r["path"]] = (r["song_id"], "new" if not rows else "changed" if changed else "same",
                               changed)
    found = jobs.song_delivery_changes(spark, folder).collect()
    assert len(found) == len(expected)
    assert {r["path"]: (r["song_id"], r["status"], r["changed"]) for r in found} == expected
    assert {status for _, status, _ in expected.values()} >= {"new", "changed"}
