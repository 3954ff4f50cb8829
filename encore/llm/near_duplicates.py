"""Groups of nearly equal texts: a size-aware similarity join on their word shingles.

Two texts are similar when the Jaccard similarity of their shingle sets reaches a threshold.
Equal sets are one to begin with.  Shingles have a global order, rare ones first; similar sets
must then share at least k of the first few, the k-prefix.  What is shuffled depends on size:

* a small set enumerates the pairs of its 2-prefix, so that only sets that share two rare
  shingles meet;
* a large set, which has too many pairs, goes into the inverted list of each shingle of its
  1-prefix.  Small sets close to the boundary do both, to meet larger ones.

The boundary lies where the pairs of a set cost more than scanning its lists.  Only groups are
wanted, not all similar pairs, so a list isn't expanded: its members are first compared with
its first member alone, which finds nearly every group in linear work, and then only members
that still belong to different groups are compared.  Parity sketches, which can't be further
apart than the sets are, rule out nearly all false candidates before texts are read again and
the exact similarity decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.texts import WordHasher, broadcast_if_small, mix, send_few_rows, slices, text_of
from encore.operators.graph import connected_components
from encore.session import scratch_folder

# Shingles whose frequency the order respects: the most frequent ones, 2 MB as a table.  Any
# common order finds all pairs; this one keeps the lists short.
COMMON = 1 << 18
_TALLIED = 1_000_000
# Characters hashed at once by a worker.
_SLICE = 500_000
# Scanning a member of a list, in units of shuffling a row.
SCAN_COST = 0.02
# Most texts picked by a broadcast of their ids; more are picked by a shuffled join.
BROADCAST_IDS = 1_000_000
# Least length of a sketch in 64-bit words; larger sets have about a bit for two shingles.
SKETCH_WORDS = 16


class Shingler:
    """Distinct shingles of texts, as sorted 64-bit hashes."""

    def __init__(self, width: int) -> None:
        self.width, self.hasher = width, WordHasher()

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        words, bounds = self.hasher(texts)
        whole = self._joined(words, self.width)
        out = []
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if end - start >= self.width:
                out.append(np.unique(whole[start:end - self.width + 1]))
            else:
                out.append(self._joined(words[start:end], end - start))
        return out

    @staticmethod
    def _joined(words: np.ndarray, width: int) -> np.ndarray:
        """Hashes of all runs of ``width`` words; none for a width of 0."""
        count = max(0, len(words) - width + 1) if width else 0
        out = np.full(count, width, np.uint64)
        for i in range(width):
            out = mix(out * np.uint64(0x9E3779B97F4A7C15) + words[i:i + count])
        return out


def prefix_length(size: int, percent: int, k: int) -> int:
    """How many first shingles of a set of ``size`` hold k of those that a similar set shares."""
    return size + (-percent * size // 100) + k


def common_shingles(rows: DataFrame, width: int) -> tuple[np.ndarray, float]:
    """The most frequent shingles, rarest first, and how many other sets a shingle's set meets
    through them on average.

    All rows are counted.  A task hands on the shingles that several of its texts have.
    """
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, total = Shingler(width), 0
        held = (np.empty(0, np.uint64), np.empty(0, np.int64))
        for batch in batches:
            for _, texts in slices(batch, budget=_SLICE):
                found, n = np.unique(np.concatenate(shingler(texts)), return_counts=True)
                total += int(n.sum())
                every, place = np.unique(np.concatenate([held[0], found]), return_inverse=True)
                counts = np.bincount(place, np.concatenate([held[1], n])).astype(np.int64)
                if len(every) > _TALLIED:
                    every, counts = every[counts > 1], counts[counts > 1]
                held = every, counts
        often = held[1] >= 3
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(held[0][often].astype(np.int64), 0)),
             pa.array(np.append(held[1][often], total)),
             pa.array(np.append(np.zeros(often.sum(), bool), True))], ["shingle", "n", "total"])

    counted = (rows.select("text").mapInArrow(tally, "shingle bigint, n bigint, total boolean")
               .groupBy("total", "shingle").agg(F.sum("n").alias("n")))
    top = counted.orderBy(F.desc("total"), F.desc("n"), "shingle").limit(COMMON + 1).toArrow()
    n, total = np.array(top["n"]), np.array(top["total"])
    everything = max(1, int(n[total].sum()))
    order = np.flatnonzero(~total)[::-1]
    return (np.array(top["shingle"])[order].astype(np.uint64),
            float((n[order].astype(float) ** 2).sum() / everything))


def boundary(partners: float, percent: int, largest: int = 400) -> int:
    """The largest size at which pairs of the 2-prefix cost less than lists of the 1-prefix."""
    small = 0
    for size in range(1, largest):
        pairs, lists = prefix_length(size, percent, 2), prefix_length(size, percent, 1)
        if pairs * (pairs - 1) / 2 <= lists * (1 + SCAN_COST * partners):
            small = size
    return small


class Profiler:
    """What the join needs to know of a set of shingles."""

    def __init__(self, common: np.ndarray, small: int, percent: int) -> None:
        self.order = np.argsort(common)
        self.common, self.small, self.percent = common[self.order], small, percent

    def signatures(self, shingles: np.ndarray) -> np.ndarray:
        """Hashes of the pairs or of the single shingles under which a set is filed."""
        size = len(shingles)
        if size * (100 - self.percent) < self.percent:
            return shingles[:0]  # any other set of such a size is too different
        ranks = np.zeros(size, np.int64)
        if len(self.common):
            at = np.minimum(np.searchsorted(self.common, shingles), len(self.common) - 1)
            ranks = np.where(self.common[at] == shingles, self.order[at] + 1, 0)
        first = shingles[np.argsort(ranks, kind="stable")[
            :prefix_length(size, self.percent, 2)]] if ranks.any() else shingles
        out = []
        if size <= self.small:
            pairs = mix(first[:prefix_length(size, self.percent, 2)])
            a, b = np.triu_indices(len(pairs), 1)
            out.append(mix(pairs[a] + pairs[b]))
        if 100 * size >= self.percent * (self.small + 1):
            out.append(first[:prefix_length(size, self.percent, 1)])
        return np.concatenate(out)

    @staticmethod
    def sketch(shingles: np.ndarray) -> np.ndarray:
        """For each of many classes of shingles, whether the set has an odd number: as many as
        a power of two that follows the set's size, so that the halves of a sketch laid over
        each other are the next shorter one."""
        bits = max(64 * SKETCH_WORDS, 1 << (len(shingles) // 2).bit_length())
        odd = np.bincount(((shingles >> np.uint64(20)) & np.uint64(bits - 1)).astype(int),
                          minlength=bits) & 1
        return np.packbits(odd.astype(np.uint8)).view(np.int64)


def profiles(rows: DataFrame, common: np.ndarray, small: int, width: int,
             percent: int) -> DataFrame:
    """(id, size, mark, signatures, sketch) of each row; equal sets have equal marks."""
    from xxhash import xxh3_128_hexdigest

    shared = rows.sparkSession.sparkContext.broadcast(common)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, profiler = Shingler(width), Profiler(shared.value, small, percent)
        for batch in batches:
            for part, texts in slices(batch, budget=_SLICE):
                sets = shingler(texts)
                filed = [profiler.signatures(s) for s in sets]
                ends = np.cumsum([0, *map(len, filed)]).astype(np.int32)
                sketches = [profiler.sketch(s) for s in sets]
                bounds = np.cumsum([0, *map(len, sketches)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([xxh3_128_hexdigest(s.tobytes()) for s in sets]),
                    pa.ListArray.from_arrays(pa.array(ends), np.concatenate(filed).view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(bounds), np.concatenate(sketches))],
                    ["id", "size", "mark", "signatures", "sketch"])

    return rows.mapInArrow(describe, "id bigint, size bigint, mark string, "
                                     "signatures array<bigint>, sketch array<bigint>")


def exactly_similar(pairs: DataFrame, rows: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of the pairs (a, b) of ids whose texts really are similar."""
    wanted = broadcast_if_small(
        pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), BROADCAST_IDS)

    def to_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(width)
        for batch in batches:
            for part, texts in slices(batch, budget=_SLICE):
                found = shingler(texts)
                ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(
                        pa.array(ends), np.concatenate(found).view(np.int64))], ["id", "shingles"])

    sets = rows.select("id", "text").join(wanted, "id").mapInArrow(
        to_sets, "id bigint, shingles array<bigint>")
    one, other = (sets.select(F.col("id").alias(x), F.col("shingles").alias(f"of_{x}")) for x in "ab")
    both = F.size(F.array_intersect("of_a", "of_b"))
    return (pairs.join(one, "a").join(other, "b")
            .where(100 * both >= percent * (F.size("of_a") + F.size("of_b") - both))
            .select("a", "b"))


def folded(sketch: str, words: F.Column) -> F.Column:
    """A sketch, or its halves laid over each other if it has more than ``words``."""
    return F.when(F.size(sketch) > words, F.zip_with(
        F.slice(sketch, 1, words), F.slice(sketch, words + 1, words),
        lambda x, y: x.bitwiseXOR(y))).otherwise(F.col(sketch))


def differing_bits(a: str, b: str) -> F.Column:
    """Number of bits in which two sketches differ.  Similar sets have sketches of the same
    length or of half or double."""
    pairs = F.zip_with(folded(a, F.size(b)), folded(b, F.size(a)),
                       lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    return F.aggregate(pairs, F.lit(0), lambda total, n: total + n)


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by similar texts: doc_id, n_shingles and component_id.

    Texts are similar when the sets of their runs of ``width`` words (of a shorter text, the
    whole) have a Jaccard similarity of at least ``percent`` hundredths.  ``component_id`` is
    the least doc_id that similar texts lead to, its own included.  NULL, empty and blank texts
    have no shingles and are linked with nothing.  Rows that repeat an id count as one document;
    a row without an id gets the component of an equal text, if any.
    """
    spark = docs.sparkSession
    work = scratch_folder(spark, "near-duplicates")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    send_few_rows(spark)
    rows = docs.select(docs["doc_id"].cast("bigint").alias("id"), text_of(docs).alias("text"))
    common, partners = common_shingles(rows, width)
    described = stored(profiles(rows, common, boundary(partners, percent), width, percent),
                       "profiles")
    marks = stored(described.where(F.col("size") > 0).groupBy("mark")
                   .agg(F.min("id").alias("node")), "marks")
    nodes = stored(described.where((F.col("size") > 0) & F.col("id").isNotNull())
                   .join(marks, "mark").where(F.col("id") == F.col("node"))
                   .select("node", "size", "signatures", "sketch").dropDuplicates(["node"]), "nodes")

    # Members of lists with at least two, beside the list's first.
    filed = nodes.select("node", F.explode("signatures").alias("signature"))
    lists = (filed.groupBy("signature").agg(F.min("node").alias("first"), F.max("node").alias("last"))
             .where(F.col("first") < F.col("last")).drop("last"))
    members = stored(filed.join(lists, "signature"), "members")

    sketches = nodes.select("node", "size", "sketch")

    def similar(pairs: DataFrame, name: str) -> DataFrame:
        """Links among candidate pairs (a, b): first by sketch, then by text."""
        one, other = (sketches.select(*(F.col(c).alias(f"{c}_{x}") for c in sketches.columns))
                      .withColumnRenamed(f"node_{x}", x) for x in "ab")
        total = F.col("size_a") + F.col("size_b")
        likely = (pairs.join(one, "a").join(other, "b")
                  .where((100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b"))
                         & ((100 + percent) * differing_bits("sketch_a", "sketch_b")
                            <= (100 - percent) * total)).select("a", "b"))
        return stored(exactly_similar(stored(likely, f"{name}-likely"), rows, width, percent), name)

    first_links = similar(members.where(F.col("node") != F.col("first"))
                          .select(F.col("first").alias("a"), F.col("node").alias("b")).distinct(),
                          "first-links")
    groups = stored(connected_components(first_links, "a", "b"), "first-groups")

    # Lists whose members still belong to several groups: compare across groups only.
    # Sketches folded to 256 bits tell smaller sets apart at once, whole ones nearly all others.
    fold = lambda i: F.aggregate(
        F.filter("sketch", lambda _, at: at % 4 == i), F.lit(0).cast("bigint"),
        lambda x, y: x.bitwiseXOR(y)).alias(f"s{i}")
    grouped = (nodes.select("node", "size", *(fold(i) for i in range(4)))
               .join(groups.select(F.col("id").alias("node"), "component"), "node", "left")
               .withColumn("component", F.coalesce("component", "node")))
    members = members.select("signature", "node").join(grouped, "node")
    open_lists = (members.groupBy("signature")
                  .agg(F.min("component").alias("low"), F.max("component").alias("high"))
                  .where(F.col("low") < F.col("high")).select("signature"))
    members = stored(members.join(open_lists, "signature"), "open-members")
    # Whole sketches aren't stored with every member: they take far more room than the rest.
    members = members.join(sketches.select("node", "sketch"), "node")
    a, b = members.alias("a"), members.alias("b")
    apart = sum((F.bit_count(F.col(f"a.s{i}").bitwiseXOR(F.col(f"b.s{i}"))) for i in range(4)),
                F.lit(0))
    crossing = (a.join(b, (F.col("a.signature") == F.col("b.signature"))
                       & (F.col("a.node") < F.col("b.node"))
                       & (F.col("a.component") != F.col("b.component"))
                       & (100 * F.col("a.size") >= percent * F.col("b.size"))
                       & (100 * F.col("b.size") >= percent * F.col("a.size"))
                       & ((100 + percent) * apart
                          <= (100 - percent) * (F.col("a.size") + F.col("b.size")))
                       & ((100 + percent) * differing_bits("a.sketch", "b.sketch")
                          <= (100 - percent) * (F.col("a.size") + F.col("b.size"))))
                .select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct())
    links = first_links.unionByName(similar(crossing, "second-links"))
    groups = connected_components(links, "a", "b").select(F.col("id").alias("node"), "component")

    found = marks.join(groups, "node", "left").select(
        "mark", F.coalesce("component", "node").alias("component"))
    return described.join(found, "mark", "left").select(
        F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.coalesce("component", "id")).otherwise(F.col("id"))
        .alias("component_id"))


def drop_similar(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with only the document of least doc_id from each group of similar ones, columns
    unchanged.  Rows without an id all stay."""
    path = scratch_folder(docs.sparkSession, "dropped-similar")
    (near_duplicate_groups(docs, width, percent)
     .where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
     .write.parquet(path))
    dropped = broadcast_if_small(docs.sparkSession.read.parquet(path), BROADCAST_IDS)
    return docs.join(dropped, docs["doc_id"] == dropped["doc_id"], "left_anti")
