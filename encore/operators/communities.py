"""Groups in a two-sided graph, such as listeners with like tastes in songs.

Links between two nodes of one side, such as pairs of listeners who share a song, are never
formed: their number grows with the square of a song's listeners.  Instead both sides carry group
labels, and in turn each side's nodes join the group of the other side to which they have the
most links beyond chance.  Every turn raises the modularity of the whole (the share of links
within groups, less what would be expected from the nodes' numbers of links), so this settles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.operators.keys import with_dense_id
from encore.session import materialize


def _join_groups(links: DataFrame, node: str, other: str, labels: DataFrame,
                 total: int) -> DataFrame:
    """(node, its number of links, label, gain): the best group for each node given the ``labels``
    of the other side."""
    # A group's size is the number of links that end in it, so the links needn't be grouped for it.
    sizes = labels.groupBy("label").agg(F.sum(f"{other}_links").alias("size"))
    ties = (links.select(node, f"{node}_links", other)
            .join(labels.select(other, "label").join(sizes, "label"), other)
            .groupBy(node, "label").agg(F.count(F.lit(1)).alias("n"), F.max("size").alias("size"),
                                        F.max(f"{node}_links").alias(f"{node}_links")))
    gain = F.col("n") - F.col(f"{node}_links") * F.col("size") / F.lit(total)
    return materialize(ties.groupBy(node).agg(
        F.max(f"{node}_links").alias(f"{node}_links"),
        F.max(F.struct(gain.alias("gain"), "label")).alias("best"))
        .select(node, f"{node}_links", "best.*"))


def _numbered(pairs: DataFrame, side: str) -> DataFrame:
    """(hash, number, links) of each node of one side, numbered without gaps by rising hash."""
    nodes = materialize(pairs.groupBy(F.col(side).alias("hash")).agg(
        F.count(F.lit(1)).alias("links")).withColumn("first", F.shiftright("hash", 48)))
    # At most 65,536 rows say how many nodes come before those with the same first bits.
    before = Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    offsets = nodes.groupBy("first").agg(F.count(F.lit(1)).alias("n")).select(
        "first", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    place = F.row_number().over(Window.partitionBy("first").orderBy("hash"))
    return materialize(nodes.withColumn("place", place).join(F.broadcast(offsets), "first")
                       .select("hash", (F.col("offset") + F.col("place")).alias("number"), "links"))


def bipartite_groups(links: DataFrame, a: str, b: str, smallest: int = 5,
                     least_gain: float = 0.005) -> DataFrame:
    """(``a``, taste_group): each node of column ``a`` with the number of its group, from 1.

    ``links`` holds pairs of nodes; repeated pairs count once and pairs with a NULL not at all.
    Ends when a turn of both sides raises the modularity by less than the share ``least_gain``.
    Members of groups with fewer than ``smallest`` then join the best of the larger groups, but
    those without a link to any stay among themselves.

    Links are shuffled again and again, so they are kept as pairs of small numbers.  Nodes are
    numbered by 64-bit hashes; should two have the same, they share a group.
    """
    named = links.select(F.col(a).alias("name"), F.col(b).alias("b")).dropna()
    pairs = named.select(F.xxhash64("name").alias("a"), F.xxhash64("b").alias("b")).distinct()
    nodes = {side: _numbered(pairs, side) for side in ("a", "b")}
    for side, known in nodes.items():
        pairs = pairs.withColumnRenamed(side, "hash").join(known, "hash").drop("hash").withColumnsRenamed(
            {"number": side, "links": f"{side}_links"})
    pairs = materialize(pairs)
    total = pairs.count()
    labels = nodes["b"].select(F.col("number").alias("b"), F.col("links").alias("b_links"),
                               F.col("number").alias("label"))
    reached = 0.0
    while True:
        groups = _join_groups(pairs, "a", "b", labels, total)
        gained = groups.agg(F.sum("gain")).first()[0] or 0.0
        if gained <= reached * (1 + least_gain):
            break
        reached = gained
        labels = _join_groups(pairs, "b", "a", groups, total)
    sizes = groups.groupBy("label").agg(F.count(F.lit(1)).alias("members"))
    large = sizes.where(F.col("members") >= smallest).select("label")
    again = _join_groups(pairs, "a", "b", labels.join(large, "label"), total)
    final = (groups.join(large.withColumn("large", F.lit(True)), "label", "left")
             .join(again.select("a", F.col("label").alias("other")), "a", "left")
             .select("a", F.when(F.col("large"), F.col("label"))
                     .otherwise(F.coalesce("other", "label")).alias("label")))
    labelled = final.select("label").distinct().join(
        nodes["b"].select(F.col("number").alias("label"), "hash"), "label")
    numbers = with_dense_id(labelled.select(F.col("hash").alias("label")), "taste_group").join(
        labelled.withColumnsRenamed({"label": "number", "hash": "label"}), "label").drop("label")
    names = named.select("name", F.xxhash64("name").alias("hash")).distinct().join(
        nodes["a"].select("hash", F.col("number").alias("a")), "hash")
    return final.withColumnRenamed("label", "number").join(numbers, "number").join(names, "a").select(
        F.col("name").alias(a), F.col("taste_group").cast("int"))


def top_items(plays: DataFrame, groups: DataFrame, member: str, item: list[str],
              k: int) -> DataFrame:
    """The ``k`` most played items of each group: (taste_group, rank, item columns, plays)."""
    counts = plays.join(groups, member).groupBy("taste_group", *item).agg(
        F.count(F.lit(1)).alias("plays"))
    order = Window.partitionBy("taste_group").orderBy(F.desc("plays"), *item)
    return (counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("taste_group", "rank", *item, "plays"))
