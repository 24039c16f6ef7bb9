"""Numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MAX = 2_147_483_647
INT_MIN = -2_147_483_648


def truncate_to_int(x: Column) -> Column:
    """Truncate a double toward zero into INT, saturating at the INT bounds (NaN gives null).

    A plain cast raises on out-of-range values when ANSI mode is on; a job
    over dirty data should not fail on one extreme value.
    """
    return (
        F.when(F.isnan(x), F.lit(None))
        .when(x >= INT_MAX, F.lit(INT_MAX))
        .when(x <= INT_MIN, F.lit(INT_MIN))
        .otherwise(x.cast("int"))
        .cast("int")
    )
