"""Helpers to build small input tables in tests."""

from __future__ import annotations

import datetime as dt

RIDE_SCHEMA = (
    "ride_id bigint, is_start boolean, start_time timestamp, end_time timestamp, start_lon float, "
    "start_lat float, end_lon float, end_lat float, passenger_cnt smallint"
)


def ts(text: str) -> dt.datetime:
    """A UTC instant from ``yyyy-MM-dd HH:mm:ss`` text."""
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=dt.timezone.utc)


def utc(value: dt.datetime) -> dt.datetime:
    """Normalize a collected timestamp to a UTC-aware datetime."""
    if value.tzinfo is None:
        return value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)
