"""Ordered scans equal plain windows, and their ranges hold equal numbers of rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidewater.operators import travel
from tidewater.operators.ordered import dense_sequence, ordered_rows, running_aggregate

BASE = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)


def order():
    return [F.col("t").asc(), F.col("id").asc()]


@pytest.fixture
def events(spark):
    """Made-up rows: one key has two thirds of them, some times are null."""
    rng = random.Random(11)
    rows = []
    for i in range(3000):
        key = "hot" if i % 3 else rng.choice([None, *(f"k{n}" for n in range(40))])
        t = BASE + dt.timedelta(seconds=rng.randrange(5000)) if i % 100 else None
        rows.append((key, t, rng.randrange(100), i))
    return spark.createDataFrame(rows, "key string, t timestamp, v long, id long")


@pytest.mark.parametrize("include_current", [True, False])
@pytest.mark.parametrize("keys", [["key"], []])
def test_running_sums_and_maxima_equal_plain_windows(events, in_many_ranges, keys, include_current):
    def job():
        return running_aggregate(
            ordered_rows(events, keys, order()), keys, order(),
            {"s": ("sum", F.col("v")), "m": ("max", F.struct("v", "id"))}, include_current,
        ).select("id", "s", "m")

    w = Window.partitionBy(*keys).orderBy(*order()).rowsBetween(Window.unboundedPreceding, Window.currentRow if include_current else -1)
    expected = events.select("id", F.coalesce(F.sum("v").over(w), F.lit(0)), F.max(F.struct("v", "id")).over(w)).collect()
    assert sorted(map(tuple, in_many_ranges(job))) == sorted(map(tuple, expected))
    assert sorted(map(tuple, job().collect())) == sorted(map(tuple, expected))


def test_an_early_time_and_a_common_time_leave_ranges_balanced(spark, in_many_ranges):
    """One row is from 1970, and most rows share one key and one time."""
    times = F.when(F.col("id") == 0, F.timestamp_seconds(F.lit(0))).when(F.col("id") % 5 > 0, F.lit(BASE)).otherwise(
        F.timestamp_seconds(F.col("id") + 1_710_000_000)
    )
    rows = spark.range(20_000).select(F.lit("hot").alias("key"), times.alias("t"), "id")
    sizes = in_many_ranges(lambda: ordered_rows(rows, ["key"], [F.col("t").asc()]).groupBy("_range").count(), ranges=10)
    assert len(sizes) == 10
    assert max(r["count"] for r in sizes) < 2 * 20_000 / 10


def test_global_sequence_is_dense(events, in_many_ranges):
    seq = sorted(in_many_ranges(lambda: dense_sequence(events.filter("t IS NOT NULL"), [], order())), key=lambda r: r.seq)
    assert [r.seq for r in seq] == list(range(1, 2971))
    assert [(r.t, r.id) for r in seq] == sorted((r.t, r.id) for r in seq)


def test_no_rows(events):
    assert dense_sequence(events.limit(0), ["key"], order()).collect() == []


def test_online_predictions_do_not_depend_on_ranges(spark, data_root, in_many_ranges):
    rides = spark.read.parquet(f"{data_root}/odd/ride_events.parquet")
    small = in_many_ranges(lambda: travel.predict_online(rides))
    assert sorted(map(tuple, small)) == sorted(map(tuple, travel.predict_online(rides).collect()))
