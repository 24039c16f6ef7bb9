"""Weighted graph operators: transition probabilities and weighted PageRank."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.columns import own_shuffle
from tidewater.session import cut_lineage


def out_weights(edges: DataFrame) -> DataFrame:
    """Total weight leaving each source (repeated edges add)."""
    return edges.groupBy("src").agg(F.sum("weight").alias("total"))


def normalize_edges(edges: DataFrame) -> DataFrame:
    """Divide every edge weight by its source's total; null when that total is 0."""
    totals = own_shuffle(out_weights(edges), "src")
    joined = edges.join(totals, "src")
    return joined.select(
        "src",
        "dst",
        "weight",
        F.when(F.col("total") != 0, F.col("weight") / F.col("total")).alias("probability"),
    )


def vertices(edges: DataFrame) -> DataFrame:
    """Distinct endpoints of all edges."""
    return edges.select(F.col("src").alias("id")).union(edges.select(F.col("dst").alias("id"))).distinct()


def _endless_starts(edges: DataFrame, start: str, end: str) -> DataFrame:
    """Vertices (``id``) from which one can walk on forever along the edges from ``start`` to ``end``.

    Each round drops the links to vertices that no link leaves.  A link to a vertex
    with one way on is moved to where that way leads, which changes no answer and
    halves a chain's length, so chains take rounds by the logarithm of their length.
    Only counts reach the driver.
    """
    links = cut_lineage(edges.select(F.col(start).alias("a"), F.col(end).alias("b")).distinct())
    left = links.count()
    while left:
        least, most = F.min("b"), F.max("b")
        ways = links.groupBy(F.col("a").alias("at")).agg(least.alias("next"), (least == most).alias("only"))
        target = F.when(F.col("only"), F.col("next")).otherwise(F.col("b")).alias("b")
        moved = cut_lineage(links.join(own_shuffle(ways, "at"), F.col("b") == F.col("at")).groupBy("a", target).agg(F.count("*").alias("n")))
        links = moved.select("a", "b")
        followed, merged = moved.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
        if followed == left:
            break
        left = merged
    return links.select(F.col("a").alias("id")).distinct()


def rankable_core(edges: DataFrame) -> DataFrame:
    """The edges left when vertices without an incoming or an outgoing edge are removed until none remains.

    A vertex stays if some way to it never began and some way from it never ends:
    it lies on a cycle or between two.  Repeated edges, self-loops and weights
    stay as they are.
    """
    onward = edges.join(own_shuffle(_endless_starts(edges, "src", "dst"), "id"), F.col("dst") == F.col("id"), "left_semi")
    return onward.join(own_shuffle(_endless_starts(onward, "dst", "src"), "id"), F.col("src") == F.col("id"), "left_semi")


def weighted_pagerank(
    edges: DataFrame,
    rounds: int,
    damping: float = 0.85,
    checkpoint_every: int = 2,
) -> DataFrame:
    """PageRank over weight-normalized transitions, ``rounds`` synchronous rounds.

    r'(v) = (1 - d) / N + d * (sum over u of r(u) * p(u, v) + D / N), where D is
    the rank held by dangling vertices (no out-edge or zero out-weight).  Ranks
    start at 1 / N and always sum to 1.  Parallel edges are merged into one
    transition before iterating, contributions to a vertex are combined
    map-side, and the rank table is checkpointed every few rounds so the plan
    stays bounded for any number of rounds.  Each round's ranks are persisted,
    so the dangling-rank sum of the next round reads them instead of
    recomputing the rounds since the last checkpoint.

    The transition table is hash-partitioned by source once and cached, so
    the per-round join reads it in place: each round shuffles only the rank
    table (one row per vertex) and the map-side combined contributions, never
    the edges.
    """
    if rounds < 0:
        raise ValueError("rounds must be non-negative")
    parts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    merged = edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight")).persist(StorageLevel.MEMORY_AND_DISK)
    transitions = (
        normalize_edges(merged)
        .filter(F.col("probability").isNotNull())
        .select("src", "dst", "probability")
        .repartition(parts, "src")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    nodes = vertices(merged).persist(StorageLevel.MEMORY_AND_DISK)
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("rank", F.lit(None).cast("double"))
    live = transitions.select(F.col("src").alias("id")).distinct().withColumn("has_out", F.lit(True))
    ranks = nodes.join(live, "id", "left").select(
        "id", F.coalesce("has_out", F.lit(False)).alias("has_out"), F.lit(1.0 / n).alias("rank")
    )
    ranks = cut_lineage(ranks)
    for i in range(rounds):
        dangling = ranks.filter(~F.col("has_out")).agg(F.sum("rank")).first()[0] or 0.0
        contrib = (
            ranks.filter(F.col("has_out"))
            .join(transitions, ranks["id"] == transitions["src"])
            .groupBy(F.col("dst").alias("id"))
            .agg(F.sum(F.col("rank") * F.col("probability")).alias("incoming"))
        )
        base = (1.0 - damping) / n + damping * dangling / n
        new_ranks = ranks.join(contrib, "id", "left").select(
            "id", "has_out", (F.lit(base) + F.lit(damping) * F.coalesce("incoming", F.lit(0.0))).alias("rank")
        )
        if (i + 1) % checkpoint_every == 0 or i + 1 == rounds:
            new_ranks = cut_lineage(new_ranks)
        else:
            new_ranks = new_ranks.persist(StorageLevel.MEMORY_AND_DISK)
        ranks.unpersist()
        ranks = new_ranks
    transitions.unpersist()
    nodes.unpersist()
    merged.unpersist()
    return ranks.select("id", "rank")
