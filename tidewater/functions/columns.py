"""Column helpers shared by the parsers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame) -> DataFrame:
    """Return ``df`` with its columns produced by a one-row ``inline``.

    Catalyst pushes filters below projections by copying the projected
    expressions into the filter.  For parsers that is costly: a filter on a
    validity column would re-run the regex split and every field check.
    Columns produced by a generator cannot be substituted that way, so
    expressions above this point are computed once per row.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def own_shuffle(totals: DataFrame, key: str) -> DataFrame:
    """Let a join on the text column ``key`` shuffle ``totals``, which are grouped by it, once more.

    Adaptive execution splits a large key's rows on the other side of a join only
    if this side is the direct result of a shuffle.  The rewritten key hides
    that the groups are already dealt by it.  Totals are small, one row per key.
    """
    return totals.withColumn(key, F.concat(key, F.lit("")))
