"""Text operators: word counts and integer lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.text import words

# An optional sign followed by ASCII digits and nothing else.
INTEGER_LINE = "\\A[+-]?[0-9]+\\z"


def explode_words(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One row per word occurrence (see ``functions.text.words``)."""
    return lines.select(F.explode(words(F.col(line_col))).alias("word"))


def word_count(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Occurrences of each word over all lines; works on streams in update or complete mode."""
    return explode_words(lines, line_col).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def parse_integer_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse each line as a 32-bit integer; ``value`` is null and ``error`` set when it is not one."""
    text = F.col(line_col)
    value = F.when(text.rlike(INTEGER_LINE), text.try_cast("int"))
    error = (
        F.when(~text.rlike(INTEGER_LINE), F.lit("not an integer"))
        .when(value.isNull(), F.lit("out of 32-bit range"))
    )
    return lines.withColumn("value", value).withColumn("error", error)


def integer_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Valid integer lines as (line_id, value, text) with the value in plain decimal."""
    parsed = parse_integer_lines(lines, line_col)
    return parsed.filter(F.col("error").isNull()).select(
        "line_id", "value", F.col("value").cast("string").alias("text")
    )


def rejected_integer_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """The lines that ``integer_lines`` leaves out, with ``error``, the reason."""
    return parse_integer_lines(lines, line_col).filter(F.col("error").isNotNull()).drop("value")
