"""Compare a job's rows with its reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os
from collections import Counter
from decimal import Decimal

import duckdb
import pandas as pd

TABLES = [
    "ride_events", "ride_lines", "trip_lines", "car_lines", "customer_versions", "trades",
    "mbox_archives", "mail_records", "graph_edges", "text_lines",
]


def duckdb_rows(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    import datetime as dt

    if v is None:
        return None
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, Decimal):  # DuckDB's frames hold decimals as floats
        return round(float(v), 6)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "item"):
        return _norm(v.item())
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        import datetime as dt

        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def rows_of(frame: pd.DataFrame, columns: list[str]) -> Counter:
    out = Counter()
    sub = frame[columns].astype(object).where(frame[columns].notna(), None)
    for rec in sub.itertuples(index=False, name=None):
        out[tuple(_norm(v) for v in rec)] += 1
    return out


def spark_rows(df) -> pd.DataFrame:
    return df.toPandas()


def compare(spark_df, sql: str, data_dir: str) -> tuple[bool, str]:
    expected = duckdb_rows(sql, data_dir)
    actual = spark_rows(spark_df)
    columns = list(actual.columns)
    if sorted(expected.columns) != sorted(columns):
        return False, f"columns differ: {list(expected.columns)} vs {columns}"
    a, e = rows_of(actual, columns), rows_of(expected, columns)
    if a == e:
        return True, f"{sum(a.values())} rows equal"
    missing = e - a
    extra = a - e
    return False, (
        f"spark {sum(a.values())} rows, sql {sum(e.values())}; "
        f"missing {sum(missing.values())} e.g. {list(missing)[:3]}; extra {sum(extra.values())} e.g. {list(extra)[:3]}"
    )
