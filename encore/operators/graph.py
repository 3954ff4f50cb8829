"""Graph algorithms over edge DataFrames, as iterative Spark jobs.

Each iteration is a join and an aggregation over the edge list.  Lineage is
cut every few iterations with ``checkpoint()`` (to the cluster's shared
checkpoint folder), so long runs neither grow their plans nor lose work when
an executor goes away.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.session import materialize

CHECKPOINT_EVERY = 5


def undirected(edges: DataFrame, a: str, b: str, weight: str | None = None) -> DataFrame:
    """Both directions of each undirected edge as (src, dst[, w])."""
    w = [F.col(weight).cast("double").alias("w")] if weight else []
    return (edges.select(F.col(a).alias("src"), F.col(b).alias("dst"), *w)
            .unionByName(edges.select(F.col(b).alias("src"), F.col(a).alias("dst"), *w)))


def vertices_of(directed: DataFrame) -> DataFrame:
    return directed.select(F.col("src").alias("id")).distinct()


def weighted_pagerank(edges: DataFrame, a: str, b: str, weight: str, damping: float = 0.85,
                      tol: float = 1e-7) -> DataFrame:
    """Stationary weighted PageRank of an undirected graph: (id, score), scores sum to 1.

    score(v) = (1 - d)/V + d * sum over neighbours u of score(u) * w(u,v) / W(u), with
    W(u) the total edge weight at u.  Stops when no score has changed by more than the
    share ``tol`` of itself since the last checkpoint; each iteration shrinks what is left
    by ``damping``, so this always comes.
    """
    directed = undirected(edges, a, b, weight)
    totals = directed.groupBy("src").agg(F.sum("w").alias("_total"))
    share = (directed.join(totals, "src")
             .select("src", "dst", (F.col("w") / F.col("_total")).alias("p")))
    share = materialize(share)
    vertices = materialize(vertices_of(directed))
    n = vertices.count()
    ranks = vertices.select("id", F.lit(1.0 / max(n, 1)).alias("score"))
    while True:
        new = ranks
        for _ in range(CHECKPOINT_EVERY):
            contrib = (share.join(new.withColumnRenamed("id", "src"), "src")
                       .groupBy(F.col("dst").alias("id"))
                       .agg(F.sum(F.col("score") * F.col("p")).alias("_in")))
            new = vertices.join(contrib, "id", "left").select(
                "id", (F.lit((1 - damping) / max(n, 1))
                       + damping * F.coalesce("_in", F.lit(0.0))).alias("score"))
        new = materialize(new)
        change = (new.join(ranks.withColumnRenamed("score", "_old"), "id")
                  .agg(F.max(F.abs(F.col("score") - F.col("_old")) / F.col("score"))).first()[0])
        ranks = new
        if change is None or change < tol:
            return ranks


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(id, component): each vertex labelled with the least vertex id of its component.

    Alternates two steps on the edges until every component is a star around its least
    vertex.  The large star links each greater neighbour of a vertex to the least vertex near
    it, the small star links each vertex and its lesser neighbours to the least of them.  The
    number of rounds grows with the logarithm of a component's size, not with its diameter.
    """
    pairs = materialize(edges.select(F.col(a).alias("src"), F.col(b).alias("dst"))
                        .where(F.col("src").isNotNull() & F.col("dst").isNotNull()).distinct())
    links = pairs.where(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct()
    seen = None
    while True:
        both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        least = both.groupBy("src").agg(F.min("dst").alias("_least"))
        large = (both.join(least, "src").where(F.col("dst") > F.col("src"))
                 .select(F.col("dst").alias("src"), F.least("src", "_least").alias("dst")).distinct())
        least = large.groupBy("src").agg(F.min("dst").alias("_least"))
        small = (large.join(least, "src").where(F.col("dst") != F.col("_least"))
                 .select(F.col("dst").alias("src"), F.col("_least").alias("dst"))
                 .unionByName(least.withColumnRenamed("_least", "dst")))
        links = materialize(small.distinct())
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))
                          ).first()
        if state == seen:
            break
        seen = state
    return vertices_of(undirected(pairs, "src", "dst")).join(
        links.withColumnRenamed("src", "id"), "id", "left").select(
        "id", F.coalesce("dst", "id").alias("component"))


def component_sizes(labels: DataFrame) -> DataFrame:
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("id", "component", "size")
