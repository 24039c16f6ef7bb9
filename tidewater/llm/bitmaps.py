"""Bitmaps of hashes that tell most unwanted rows before they are moved."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A bitmap has so many words of 64 bits.
BITMAP_WORDS = 1 << 21


def with_bits(rows: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
    """Add ``maybe``: false for most rows whose ``column``, a hash, isn't in ``wanted``, by a bitmap of limited size."""
    word = F.pmod(F.shiftright(column, 6), F.lit(BITMAP_WORDS)).alias("word")
    bit = F.expr(f"shiftleft(1L, cast({column} & 63 AS int))")
    bitmap = wanted.groupBy(word).agg(F.bit_or(bit).alias("bits"))
    some = rows.withColumn("word", word).join(F.broadcast(bitmap), "word", "left")
    return some.withColumn("maybe", F.coalesce(F.col("bits").bitwiseAND(bit) != 0, F.lit(False))).drop("word", "bits")


def mostly_wanted(rows: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
    """Drop most rows whose ``column`` isn't in ``wanted``.  This keeps them from being moved; a join must follow."""
    return with_bits(rows, column, wanted).filter("maybe").drop("maybe")
