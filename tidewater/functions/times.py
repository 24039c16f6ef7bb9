"""UTC calendar helpers that do not depend on the session time zone.

Spark renders and parses ``TIMESTAMP`` values in the session zone.  These
helpers work from epoch microseconds instead, so months, days and text forms
are UTC ones whatever the session zone is, including across daylight-saving
changes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


# Fixed-width fields that ``utc_format`` writes; other pattern characters are copied.
FIELDS = ("yyyy", "MM", "dd", "HH", "mm", "ss")


def _utc_fields(ts: Column) -> dict[str, Column]:
    micros = F.unix_micros(ts)
    day = F.floor(micros / F.lit(MICROS_PER_DAY))
    date = F.date_from_unix_date(day.cast("int"))
    seconds = F.floor((micros - day * F.lit(MICROS_PER_DAY)) / F.lit(1_000_000))
    parts = {
        "yyyy": (F.year(date), 4),
        "MM": (F.month(date), 2),
        "dd": (F.dayofmonth(date), 2),
        "HH": (F.floor(seconds / 3600), 2),
        "mm": (F.floor((seconds % 3600) / 60), 2),
        "ss": (seconds % 60, 2),
    }
    return {k: F.lpad(v.cast("long").cast("string"), width, "0") for k, (v, width) in parts.items()}


def utc_format(ts: Column, pattern: str) -> Column:
    """Format an instant as UTC text; ``pattern`` uses the fields yyyy, MM, dd, HH, mm and ss.

    The text is assembled from integer calendar fields, so it is the same in
    every session time zone (``date_format`` would render in the session zone).
    """
    fields = _utc_fields(ts)
    pieces, i = [], 0
    while i < len(pattern):
        for name in FIELDS:
            if pattern.startswith(name, i):
                pieces.append(fields[name])
                i += len(name)
                break
        else:
            pieces.append(F.lit(pattern[i]))
            i += 1
    return F.when(ts.isNotNull(), F.concat(*pieces))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def parse_utc(text: Column, pattern: str) -> Column:
    """Parse UTC wall-clock text into an instant; null when the text does not match ``pattern``."""
    return F.try_to_timestamp(F.concat(text, F.lit("+00:00")), F.lit(pattern + "XXX"))
