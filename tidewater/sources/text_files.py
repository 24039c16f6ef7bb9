"""Plain text and tab-separated files: lines, weighted edges and ranks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.ordered import dense_sequence


def read_lines(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Text files as one ``line`` per row (a stream of new files when ``streaming``)."""
    reader = spark.readStream if streaming else spark.read
    return reader.text(path).select(F.col("value").alias("line"))


def read_numbered_lines(spark: SparkSession, path: str, separator: str | None = None, across_files: bool = False) -> DataFrame:
    """Text files as ``file_name``, ``line_no`` from 1 and ``line``, numbered in the order of each file.

    Files are split over many tasks wherever a ``separator`` occurs (default: line
    ends).  With ``across_files``, numbers run on from file to file by their paths.
    """
    reader = spark.read.option("lineSep", separator) if separator else spark.read
    # A row's number in its task orders the rows of a block of the file.
    place = F.struct(F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row"))
    lines = reader.text(path).select(
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_name").alias("file_name"), place.alias("place"), F.col("value").alias("line")
    )
    keys, order = ([], ["file_path", "place"]) if across_files else (["file_path"], ["place"])
    return dense_sequence(lines, keys, [F.col(c).asc() for c in order], "line_no").select("file_name", "line_no", "line")


def write_lines(df: DataFrame, column: str, path: str, mode: str = "errorifexists") -> None:
    """Write one text line per row from ``column``, one file per task."""
    df.select(F.col(column).cast("string").alias("value")).write.mode(mode).text(path)


def parse_edges(lines: DataFrame) -> DataFrame:
    """Split each ``line`` at its tabs into ``src``, ``dst`` and ``weight``; names are taken as they stand.

    ``error`` is set, and the rest null, unless a line has three fields with a
    number last.
    """
    fields = F.split("line", "\t", -1)
    weight = F.get(fields, F.lit(2)).try_cast("double")
    valid = F.coalesce((F.size(fields) == 3) & weight.isNotNull(), F.lit(False))
    names = [F.when(valid, F.get(fields, F.lit(i))).alias(name) for i, name in enumerate(("src", "dst"))]
    error = F.when(~valid, F.lit("not two names and a number"))
    return lines.select("line", *names, F.when(valid, weight).alias("weight"), error.alias("error"))


def read_edges(spark: SparkSession, path: str) -> DataFrame:
    """Valid edges of tab-separated text files; ``rejected_edges`` returns the other lines."""
    return parse_edges(read_lines(spark, path)).filter("error IS NULL").select("src", "dst", "weight")


def rejected_edges(spark: SparkSession, path: str) -> DataFrame:
    """Lines of edge files that are no edges, with the reason."""
    return parse_edges(read_lines(spark, path)).filter("error IS NOT NULL").select("line", "error")


def write_ranks(ranks: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``id<TAB>rank`` lines, ids as they stand."""
    line = F.concat(F.coalesce("id", F.lit("")), F.lit("\t"), F.coalesce(F.col("rank").cast("string"), F.lit("")))
    write_lines(ranks.select(line.alias("line")), "line", path, mode)


def read_ranks(spark: SparkSession, path: str) -> DataFrame:
    """Read ranks written by ``write_ranks``."""
    fields = F.split("line", "\t", -1)
    return read_lines(spark, path).select(F.get(fields, F.lit(0)).alias("id"), F.get(fields, F.lit(1)).try_cast("double").alias("rank"))
