"""Files in which a lookup by any of several columns reads only a part.

Sorting a table serves lookups by its first sort column alone.  Here the rows are cut in two
again and again, each time near the middle value of another column, until each part is a file.
Each file then holds a narrow range of every column, and readers skip the others by the least
and greatest values that Parquet keeps.  Unlike fixed cells or a curve through them, the files
stay even where a few values hold many rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate, groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows, by a hash of their id, whose values show where to cut.
SAMPLE = 100_000
# How far from its even share of rows a file may get by one cut.
UNEVEN = 0.05


def _rank(value) -> tuple:
    """NULLs come first."""
    return (value is not None, value)


def _cut(rows: list[tuple], column: int, files: int) -> tuple[int, object] | None:
    """The cut by a column that is nearest to the middle and fair: how many of the files are for
    the rows up to it, and the last value before it.  None if its values allow no such cut."""
    runs = [(v, len(list(same))) for v, same in groupby(sorted((r[column] for r in rows), key=_rank))]
    best = None
    for (value, _), upto in zip(runs[:-1], accumulate(n for _, n in runs)):
        share = upto / len(rows)
        left = min(files - 1, max(1, round(share * files)))
        uneven = max(share * files / left, (1 - share) * files / (files - left)) - 1
        if uneven <= UNEVEN and 0.25 < share < 0.75 and (
                best is None or abs(share - 0.5) < best[0]):
            best = abs(share - 0.5), left, value
    return best and best[1:]


def file_number(rows: list[tuple], columns: Sequence[str], files: int) -> Column:
    """The number (from 0) of each row's file, as cuts that divide the sample ``rows`` evenly.

    The columns take turns, but the last one, which has no value twice, only stands in where the
    others' values are too frequent to divide the rows evenly.
    """
    def divide(rows: list[tuple], files: int, first: int, turns: tuple[int, ...]) -> Column:
        if files == 1:
            return F.lit(first)
        for column in (*turns, len(columns) - 1):
            cut = _cut(rows, column, files)
            if cut:
                break
        else:  # too few rows to tell
            return F.lit(first) + F.pmod(F.xxhash64(columns[-1]), F.lit(files)).cast("int")
        (left, value), name = cut, F.col(columns[column])
        upto = name.isNull() if value is None else name.isNull() | (name <= F.lit(value))
        turns = tuple(t for t in turns if t != column) + (column,) * (column in turns)
        below = [r for r in rows if _rank(r[column]) <= _rank(value)]
        above = [r for r in rows if _rank(r[column]) > _rank(value)]
        return F.when(upto, divide(below, left, first, turns)).otherwise(
            divide(above, files - left, first + left, turns))

    return divide(rows, files, 0, tuple(range(len(columns) - 1)))


def clustered_files(df: DataFrame, columns: Sequence[str], id_column: str,
                    files: int) -> DataFrame:
    """``df`` in ``files`` partitions of about equal size (up to some hundred), each with a
    narrow range of every one of ``columns``; ``id_column`` has no value twice.

    Name columns with few or uneven values first: they are cut while many files are left to
    share out, which gives them more choice."""
    every = -(-df.count() // SAMPLE) or 1
    names = [*columns, id_column]
    sample = df.where(F.pmod(F.xxhash64(id_column), F.lit(every)) == 0).select(*names).collect()
    return (df.repartitionById(files, file_number([tuple(r) for r in sample], names, files))
            .sortWithinPartitions(*columns))
