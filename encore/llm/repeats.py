"""Periodic runs in texts: passages that repeat themselves back to back.

A run is a stretch of words with a smallest period, as long as it can be.  Every run holds a
Lyndon word (smaller than all its own endings) of the period's length, and that word is the
longest one to begin there, either under the order of the words or under the reverse order.
Grouping all suffixes by their longest Lyndon word, as the first phase of Baier's suffix
sorter does, finds these words for both orders; equal neighbours are stretched to both sides,
as far as the period holds.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.texts import send_few_rows, slices, text_of


def lyndon_groups(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each position, the length of the longest Lyndon word that begins there and the
    number of its group; positions share a group if their Lyndon words are equal.

    Groups start as the positions of one code each and are finished from the highest down.  A
    finished group's word, with its repeats, is the next part of the word of the nearest
    unfinished position before it, which so moves up to a group right above its old one.
    """
    order = np.argsort(codes, kind="stable")
    values, starts = np.unique(codes[order], return_index=True)
    members: list = np.split(order, starts[1:])
    group = array("q", np.searchsorted(values, codes).astype(np.int64).tobytes())
    below, above = list(range(-1, len(members) - 1)), list(range(1, len(members) + 1))
    lengths = [1] * len(members)
    # The nearest unfinished position at or before each, counted from 1; 0 is none.
    open_at = array("q", range(len(codes) + 1))
    top = len(members) - 1
    while top >= 0:
        held = members[top]
        held = [i for i in (held if isinstance(held, list) else held.tolist()) if group[i] == top]
        members[top] = None
        for i in held:
            open_at[i + 1] = i
        repeats: dict[int, int] = {}
        for i in held:
            root = i
            while open_at[root] != root:
                root = open_at[root]
            while open_at[i] != root:
                open_at[i], i = root, open_at[i]
            if root:
                repeats[root - 1] = repeats.get(root - 1, 0) + 1
        moved: dict[tuple[int, int], list[int]] = {}
        for i, times in repeats.items():
            moved.setdefault((times, group[i]), []).append(i)
        for times, old in sorted(moved, reverse=True) if len(moved) > 1 else moved:
            new, upper = len(members), above[old]
            members.append(moved[times, old])
            for i in members[new]:
                group[i] = new
            lengths.append(lengths[old] + times * lengths[top])
            below.append(old)
            above.append(upper)
            below[upper], above[old] = new, new
        top = below[top]
    groups = np.frombuffer(group, np.int64)
    return np.array(lengths)[groups], groups


def agreement(left: np.ndarray, right: np.ndarray) -> int:
    """How many leading entries of two arrays are equal."""
    n, done, step = min(len(left), len(right)), 0, 16
    while done < n:
        differ = left[done:min(n, done + step)] != right[done:min(n, done + step)]
        if differ.any():
            return done + int(differ.argmax())
        done, step = done + step, step * 2
    return n


def find_runs(codes: np.ndarray, exponent: int, shortest: int) -> set[tuple[int, int, int]]:
    """All runs (start, length, period) of at least ``exponent`` (2 or more) periods and
    ``shortest`` entries."""
    runs = set()
    for ordered in (codes, -codes):
        lengths, groups = lyndon_groups(ordered)
        at = np.arange(len(codes))
        before, after = at - lengths, at + lengths
        # A run of e periods holds e - 1 equal Lyndon words in a row; start from the first.
        first = (before < 0) | (groups[before] != groups)
        again = np.append(groups, -1)[np.minimum(after, len(codes))] == groups
        found, ahead = first, at
        for _ in range(exponent - 2):
            found = found & again[ahead]
            ahead = np.minimum(ahead + lengths, len(codes) - 1)
        for i in np.flatnonzero(found).tolist():
            period = int(lengths[i])
            right = agreement(codes[i:], codes[i + period:])
            left = agreement(codes[:i][::-1], codes[:i + period][::-1])
            length = left + period + right
            if length >= max(shortest, exponent * period):
                runs.add((i - left, length, period))
    return runs


def repeated_stretches(codes: np.ndarray, texts: np.ndarray, exponent: int,
                       shortest: int) -> Iterator[tuple[int, int]]:
    """Stretches (start, end) of many texts' words outside which no run lies.

    Each word of a run occurs in it once a period.  So a word that its stretch holds less
    often lies in no run and cuts the stretch in two; this goes on while it rules out much.
    """
    kept, stretch, removed = np.arange(len(codes)), texts, len(codes)
    while removed * 10 > len(kept) > 0:
        _, which, times = np.unique(stretch * (int(codes.max()) + 1) + codes[kept],
                                    return_inverse=True, return_counts=True)
        frequent = kept[times[which] >= exponent]
        cut = (np.diff(frequent) != 1) | (np.diff(texts[frequent]) != 0)
        stretch = np.cumsum(np.append(np.zeros(min(1, len(frequent)), bool), cut))
        enough = np.bincount(stretch)[stretch] >= shortest if len(frequent) else cut
        removed = len(kept) - int(enough.sum())
        kept, stretch = frequent[enough], stretch[enough]
    if len(kept):
        for part in np.split(kept, np.flatnonzero(np.diff(stretch)) + 1):
            yield int(part[0]), int(part[-1]) + 1


def text_runs(texts: list[str], exponent: int,
              shortest: int) -> Iterator[tuple[list[bytes], list[tuple[int, int, int]]]]:
    """The words of each text and its runs (start, length, period), in order."""
    words = [t.encode("utf-8", "surrogatepass").split() for t in texts]
    numbers: dict[bytes, int] = {}
    codes = np.fromiter((numbers.setdefault(w, len(numbers)) for ws in words for w in ws),
                        np.int64)
    sizes = np.array([len(ws) for ws in words])
    starts = np.cumsum(sizes) - sizes
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    owner = np.repeat(np.arange(len(texts)), sizes)
    for begin, end in repeated_stretches(codes, owner, exponent, shortest):
        text = int(owner[begin])
        shift = begin - int(starts[text])
        runs[text] += [(start + shift, length, period) for start, length, period
                       in find_runs(codes[begin:end], exponent, shortest)]
    for ws, found in zip(words, runs):
        yield ws, sorted(found, key=lambda run: (run[0], run[2]))


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that a run only repeats: of each run its first period stays."""
    if not runs:
        return words
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period:start + length] = False
    return [words[i] for i in np.flatnonzero(kept).tolist()]


def periodic_runs(docs: DataFrame, exponent: int = 4, shortest: int = 6,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row (id, runs, collapsed) for each row of ``docs``.

    ``runs`` lists the start (word number from 0), length and smallest period, in words, of
    every run of at least ``exponent`` (2 or more) periods and ``shortest`` words, by start and
    then period.  ``collapsed`` is the text's words joined by one blank, without those that any
    run holds after its first period.  Words are what blanks (space, 0x09-0x0D) separate, and
    compare exactly.  NULL and empty texts have no runs and an empty ``collapsed``.  Rows with
    equal or NULL ids stay separate; other columns are not read.  A text is searched whole: its
    words take about 100 bytes each of a worker's memory.
    """
    send_few_rows(docs.sparkSession)
    rows = docs.select(docs[id_column].alias("id"), text_of(docs, text_column).alias("text"))
    run = "struct<start:bigint,length:bigint,period:bigint>"

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))
        for batch in batches:
            for part, texts in slices(batch):
                found, collapsed = [], []
                for words, runs in text_runs(texts, exponent, shortest):
                    found.append([dict(zip(("start", "length", "period"), r)) for r in runs])
                    collapsed.append(b" ".join(collapse(words, runs)).decode())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(found, kind), pa.array(collapsed, pa.string())],
                    ["id", "runs", "collapsed"])

    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(search, f"id {kind}, runs array<{run}>, collapsed string")
            .withColumnRenamed("id", id_column))


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: the number of its runs, the longest of them (ties: the first, then that of
    the smallest period; NULLs without a run), and digests of all runs and of the collapsed
    text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r.start, r.length, r.period), F.lit("\n"))), "")
    found = periodic_runs(docs).withColumn("longest", longest)
    return found.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"),
        (-F.col("longest.start")).alias("start"), F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.expr("-(1000 * longest.length div longest.period)").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
