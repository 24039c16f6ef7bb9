"""Graph jobs over ``graph_edges``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import graph as ops
from tidewater.session import read_table


def edge_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every edge with its transition probability weight / W(src)."""
    return ops.normalize_edges(read_table(spark, data_dir, "graph_edges"))


def rankable_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """The part of the graph where every vertex has an incoming and an outgoing edge, as PageRank assumes."""
    return ops.rankable_core(read_table(spark, data_dir, "graph_edges").select("src", "dst", "weight"))


def weighted_pagerank(spark: SparkSession, data_dir: str, rounds: int = 10) -> DataFrame:
    """Weighted PageRank of every vertex after ``rounds`` rounds."""
    return ops.weighted_pagerank(read_table(spark, data_dir, "graph_edges"), rounds)
