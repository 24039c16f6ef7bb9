"""Running aggregates and dense sequence numbers that no large key can slow down.

A plain ``Window.partitionBy(key).orderBy(t)`` puts every row of a key into one
task, and an unpartitioned window puts the whole table there.  Here
``ordered_rows`` deals the rows by ranges of their full order (keys, order
columns and a hash of the row against ties), so that each range holds about as
many rows, whatever the keys and times.  The ranges are written once to the shared
checkpoint folder.  Each range is then scanned by its own window.

Only the key at the beginning of a range can have rows in earlier ranges.  So
what is carried over from there is at most one row per range, and joins back by
broadcast.

Only associative aggregates work this way: ``sum`` and ``max`` (``max`` of a
struct picks the row that is latest in the struct's field order).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import write_through

FUNCTIONS = {"sum": F.sum, "max": F.max}
# Columns that ``ordered_rows`` adds: the number of the range, and the hash that breaks ties.
RANGE, TIE = "_range", "_tie"


def ordered_rows(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Write ``df`` in ranges of (``keys``, ``order``) with about equal row counts.

    Adds ``_range``, which grows along the order, and ``_tie``.  Equal rows are
    interchangeable and share a range.  The number of ranges follows
    ``spark.sql.shuffle.partitions`` and the size of the data.
    """
    tied = df.withColumn(TIE, F.xxhash64(*df.columns))
    dealt = tied.repartitionByRange(*[F.col(k).asc() for k in keys], *order, F.col(TIE).asc())
    return write_through(dealt.withColumn(RANGE, F.spark_partition_id()))


def running_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    aggregates: dict[str, tuple[str, Column]],
    include_current: bool = True,
) -> DataFrame:
    """Add running aggregates over each key's rows in ``order``.

    ``rows`` come from ``ordered_rows`` with the same keys and order, possibly
    with columns added since.  ``aggregates`` maps an output column to
    ``("sum" | "max", value)``.  With ``include_current`` the frame ends at the
    row itself, otherwise just before it.  Sums over an empty frame are 0 and
    maxima null.
    """
    end = Window.currentRow if include_current else -1
    within = Window.partitionBy(RANGE, *keys).orderBy(*order, TIE).rowsBetween(Window.unboundedPreceding, end)
    ranges = Window.partitionBy(*keys).orderBy(RANGE)
    before = ranges.rowsBetween(Window.unboundedPreceding, -1)

    totals = rows.groupBy(RANGE, *keys).agg(*[FUNCTIONS[kind](value).alias(name) for name, (kind, value) in aggregates.items()])
    carried = totals.select(
        F.col(RANGE).alias("_in"),
        *[F.col(k).alias(f"_of_{k}") for k in keys],
        *[FUNCTIONS[kind](name).over(before).alias(f"_before_{name}") for name, (kind, _) in aggregates.items()],
        F.row_number().over(ranges).alias("_nth"),
    ).filter("_nth > 1").drop("_nth")

    scanned = rows.select("*", *[FUNCTIONS[kind](value).over(within).alias(name) for name, (kind, value) in aggregates.items()])
    same = F.col(RANGE) == F.col("_in")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_of_{k}"))
    joined = scanned.join(F.broadcast(carried), same, "left")
    whole = {}
    for name, (kind, _) in aggregates.items():
        here, earlier = F.col(name), F.col(f"_before_{name}")
        whole[name] = F.coalesce(here, F.lit(0)) + F.coalesce(earlier, F.lit(0)) if kind == "sum" else F.greatest(here, earlier)
    return joined.withColumns(whole).drop(*carried.columns)


def dense_sequence(df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str = "seq") -> DataFrame:
    """Number each key's rows 1, 2, ... in ``order`` (rows tied in the order get distinct numbers)."""
    one = F.lit(1).cast("long")
    return running_aggregate(ordered_rows(df, keys, order), keys, order, {name: ("sum", one)}).drop(RANGE, TIE)
