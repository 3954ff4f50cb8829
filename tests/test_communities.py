"""Taste groups: planted groups are found, and odd listeners have a group too."""

from __future__ import annotations

import os
import random
from collections import Counter

from encore.operators import communities
from encore.sources.tables import read_table


def test_planted_groups_are_found(spark):
    rng = random.Random(2)
    links = []
    for listener in range(240):
        for _ in range(12):
            kind = listener % 4 if rng.random() < 0.8 else rng.randint(0, 3)
            links.append((listener, f"{kind}-{int(30 * rng.random() ** 2)}"))
    links += [(999, f"{k}-{i}") for k in range(4) for i in range(30)]  # one who likes everything
    links += [(1000, "alone"), (1001, None), (None, "0-0")]
    found = {r["who"]: r["taste_group"] for r in communities.bipartite_groups(
        spark.createDataFrame(links, "who int, song string"), "who", "song").collect()}
    assert sorted(found) == [*range(240), 999, 1000]
    groups = [Counter(found[i] for i in range(240) if i % 4 == kind).most_common(1)[0]
              for kind in range(4)]
    assert len({g for g, _ in groups}) == 4 and min(n for _, n in groups) >= 55
    assert found[1000] not in {found[i] for i in range(240)}


def test_nodes_are_numbered_by_hash_without_gaps(spark):
    hashes = [-(1 << 63), -5, -4, 0, 1, 1 << 48, (1 << 48) + 1, (1 << 63) - 1]
    pairs = spark.createDataFrame([(h, i) for i in range(3) for h in hashes[i:]], "a bigint, b bigint")
    found = {r["hash"]: (r["number"], r["links"]) for r in communities._numbered(pairs, "a").collect()}
    assert found == {h: (n, min(n, 3)) for n, h in enumerate(hashes, 1)}
