"""Misspelt plays against edit distances of all pairs."""

from __future__ import annotations

import random
from collections import Counter

from encore import schemas
from encore.operators import spelling
from encore.sources.tables import read_table


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(last + (x != y), row[j] + 1, row[j - 1] + 1)
    return row[-1]


def all_pairs(events, catalog):
    plays = Counter((r["artist"], r["song"]) for r in events.where("page = 'NextSong'").collect()
                    if r["artist"] is not None and r["song"] is not None)
    songs = {(r["song_id"], r["artist_name"], r["title"]) for r in catalog.collect()}
    known = {(a, t) for _, a, t in songs}
    rows = []
    for (artist, song), n in plays.items():
        if (artist, song) in known:
            continue
        for song_id, name, title in songs:
            if name is None or title is None:
                continue
            if abs(len(artist) - len(name)) + abs(len(song) - len(title)) > 2:
                continue
            distance = edits(artist, name) + edits(song, title)
            if distance <= 2:
                rows.append((artist, song, song_id, name, title, distance, n))
    return sorted(rows)


def found(events, catalog):
    return sorted(map(tuple, spelling.match_misspelt_plays(events, catalog).collect()))


def test_equals_all_pairs(spark, small, odd):
    for folder in (small, odd):
        tables = [read_table(spark, folder, t) for t in ("listen_events", "song_catalog")]
        rows = all_pairs(*tables)
        assert rows and found(*tables) == rows


def misspell(rng, text, errors):
    for _ in range(errors):
        i = rng.randint(0, len(text))
        text = rng.choice([text[:i] + rng.choice("aé😀 ") + text[i:], text[:i] + text[i + 1:],
                           text[:i] + rng.choice("xab") + text[i + 1:]])
    return text


def test_any_two_errors_are_found(spark):
    rng = random.Random(11)
    names = ["".join(rng.choices("ab é", k=rng.choice([0, 1, 2, 3, 5, 8, 20, 47, 48, 49, 50, 90])))
             for _ in range(240)]
    songs = [(f"S{i}", names[i], rng.choice(names)) for i in range(240)] + [("S0", names[0], None)]
    plays = []
    for _, artist, title in songs[:-1] * 4:
        first = rng.randint(0, 2)
        plays.append((misspell(rng, artist, first), misspell(rng, title, 2 - first), "NextSong"))
    plays += [(None, "a", "NextSong"), ("a", None, "NextSong"), ("a", "b", "Home")]
    columns = {"artist": 0, "song": 1, "page": 2}
    events = spark.createDataFrame(
        [tuple(p[columns[n]] if n in columns else None for n in schemas.STG_EVENTS.names)
         for p in plays], schemas.STG_EVENTS)
    catalog = spark.createDataFrame(songs, "song_id string, artist_name string, title string")
    rows = all_pairs(events, catalog)
    assert len(rows) > 500 and found(events, catalog) == rows
