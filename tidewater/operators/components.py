"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import cut_lineage


def _point_at_least(edges: DataFrame) -> DataFrame:
    """Join every end ``a`` with the smallest ``b`` it is linked to, or itself if that is smaller."""
    least = edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return edges.join(least, "a")


def connected_components(links: DataFrame, passes: int | None = None) -> DataFrame:
    """The component of every vertex that appears in ``links``.

    ``links`` has two columns of one type, ``a`` and ``b``; direction, repeats
    and self-links don't matter.  Returns ``node`` and ``component``, the
    smallest vertex that can be reached.  Each pass replaces links by links to
    smaller vertices until every vertex points at its component's smallest; the
    number of passes grows with the logarithm of the longest chain.  Only counts
    reach the driver, and each pass is checkpointed in the shared folder.

    With ``passes``, it stops after so many.  What has one component then is still
    connected, but a component may be in several parts.
    """
    edges = cut_lineage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    loops = edges.filter("a = b").select(F.col("a").alias("node"), F.col("b").alias("component"))
    edges = edges.filter("a > b")
    mark, done = None, 0
    while done != passes:
        both = edges.union(edges.select("b", "a"))
        large = _point_at_least(both).filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        near = _point_at_least(large)
        small = near.select("a", F.col("m").alias("b")).union(
            near.filter("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        )
        edges = cut_lineage(small.distinct())
        done += 1
        if passes:
            continue
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(seen) == mark:
            break
        mark = tuple(seen)
    found = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component"))
    return found.union(roots).union(loops).groupBy("node").agg(F.min("component").alias("component"))
