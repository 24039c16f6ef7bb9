"""Text jobs over ``text_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import text as ops
from tidewater.session import read_table


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each word over all lines."""
    return ops.word_count(read_table(spark, data_dir, "text_lines"))


def streaming_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final state of the running word count: equal to the batch count."""
    return word_count(spark, data_dir)


def integer_lines_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines holding a 32-bit integer, with the value in plain decimal."""
    return ops.integer_lines(read_table(spark, data_dir, "text_lines"))


def topic_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages republished unchanged: one row per input line with its text as value."""
    return read_table(spark, data_dir, "text_lines").select("line_id", F.col("line").alias("value"))
