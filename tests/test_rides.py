"""Ride operators on small hand-made logs."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from rows import RIDE_SCHEMA, ts, utc
from tidewater.functions.geo import NYC
from tidewater.operators import rides as ops
from tidewater.sources import ride_log

LINES = [
    "1,START,2013-01-01 00:15:00,1970-01-01 00:00:00,-73.9933,40.749375,-73.9793,40.774375,2",
    "2,START,2013-01-01 00:16:00,1970-01-01 00:00:00,,,-73.9793,40.774375,1",
    "1,END,2013-01-01 00:27:00,2013-01-01 00:15:00,-73.9933,40.749375,-73.9793,40.774375,2",
]


def lines_df(spark, lines):
    return spark.createDataFrame(list(enumerate(lines, 1)), "line_id bigint, line string")


def test_parse_and_popular_places_with_threshold_one(spark):
    parsed = ride_log.parse_ride_lines(lines_df(spark, LINES))
    rides = ride_log.valid_rows(parsed, ops.RIDE_COLUMNS)
    assert rides.count() == 3
    kept = ops.cleanse_rides(rides)
    assert sorted(r.ride_id for r in kept.collect()) == [1, 1]
    places = ops.popular_places(rides, min_count=1).collect()
    got = {(p.cell_id, utc(p.window_end).strftime("%H:%M"), p.is_start) for p in places}
    assert got == {
        (50040, "00:20", True), (50040, "00:25", True), (50040, "00:30", True),
        (45050, "00:30", False), (45050, "00:35", False), (45050, "00:40", False),
    }
    centre = [p for p in places if p.cell_id == 50040][0]
    assert centre.lon == pytest.approx(-73.9933, abs=1e-4)
    assert centre.lat == pytest.approx(40.749375, abs=1e-5)


@pytest.mark.parametrize("count,kept", [(19, False), (20, True), (21, True)])
def test_threshold_is_inclusive(spark, count, kept):
    rows = [
        (i, True, ts("2024-03-04 10:01:00"), ts("1970-01-01 00:00:00"), -73.99, 40.75, -73.98, 40.77, 1)
        for i in range(count)
    ]
    rides = spark.createDataFrame(rows, RIDE_SCHEMA)
    places = ops.popular_places(rides).collect()
    assert (len(places) == 3) == kept
    assert all(p.cnt == count for p in places)


def test_invalid_lines_are_quarantined(spark):
    bad = [
        "3,START,2013-01-01 00:15:00,1970-01-01 00:00:00,-73.99,40.74,-73.97,40.77",
        "4,PAUSE,2013-01-01 00:15:00,1970-01-01 00:00:00,-73.99,40.74,-73.97,40.77,1",
        "5,START,2013-01-01 00:15:00,1970-01-01 00:00:00,NaN,40.74,-73.97,40.77,1",
        "6,START,2013-01-01 00:15:00,1970-01-01 00:00:00,-73.99,40.74,-73.97,40.77,x",
        " 7,START,2013-01-01 00:15:00,1970-01-01 00:00:00,-73.99,40.74,-73.97,40.77,1",
        "8,END,2013-01-01 00:15:00,2013-01-01 00:05:00,-73.99,40.74,-73.97,40.77,1\r",
        "",
    ]
    parsed = ride_log.parse_ride_lines(lines_df(spark, bad))
    reasons = {r.line_id: r.reason for r in ride_log.quarantine(parsed).collect()}
    assert set(reasons) == {1, 2, 4, 5, 7}
    valid = {r.ride_id: r for r in ride_log.valid_rows(parsed, ride_log.PARSED_COLUMNS).collect()}
    assert math.isnan(valid[5].start_lon)
    assert utc(valid[8].start_time) == ts("2013-01-01 00:05:00")
    assert utc(valid[8].event_time) == ts("2013-01-01 00:15:00")
    with pytest.raises(ride_log.InvalidInputError):
        ride_log.raise_on_invalid(parsed)


def test_nan_fails_the_box_and_bounds_are_inclusive(spark):
    rows = [
        (1, True, ts("2024-03-04 10:00:00"), ts("1970-01-01 00:00:00"), float("nan"), 40.75, -73.98, 40.77, 1),
        (2, True, ts("2024-03-04 10:00:00"), ts("1970-01-01 00:00:00"), -73.99, 40.5, -73.98, 41.0, None),
        (3, True, ts("2024-03-04 10:00:00"), ts("1970-01-01 00:00:00"), -74.05, 40.75, -73.98, 40.77, 1),
        (4, True, ts("2024-03-04 10:00:00"), ts("1970-01-01 00:00:00"), 0.0, 0.0, -73.98, 40.77, 1),
    ]
    kept = ops.cleanse_rides(spark.createDataFrame(rows, RIDE_SCHEMA)).collect()
    assert [r.ride_id for r in kept] == [2]
    assert kept[0].passenger_cnt is None


def test_written_lines_parse_back_to_the_same_rows(spark):
    parsed = ride_log.parse_ride_lines(lines_df(spark, LINES))
    rides = ride_log.valid_rows(parsed, ride_log.PARSED_COLUMNS)
    text = rides.select("line_id", ride_log.format_ride_lines(rides).alias("line"))
    again = ride_log.valid_rows(ride_log.parse_ride_lines(text), ride_log.PARSED_COLUMNS)
    assert sorted(again.collect()) == sorted(rides.collect())


def test_route_of_a_diagonal_ride_reaches_its_end(spark):
    rides = spark.createDataFrame(
        [(1, True, ts("2024-03-04 10:00:00"), ts("1970-01-01 00:00:00"), -73.9993, 40.8994, -73.9951, 40.8956, 1)],
        RIDE_SCHEMA,
    )
    steps = sorted((r.step, r.cell_id) for r in ops.route_cells(rides).collect())
    assert steps[0][0] == 0
    assert [s for s, _ in steps] == list(range(len(steps)))


def reference_walk(x0, y0, xe, ye):
    """The route rule step by step, as plain Python."""
    if xe < x0:
        x0, y0, xe, ye = xe, ye, x0, y0
    slope = (ye - y0) / (xe - x0 + 1e-8)
    s = 1 if slope > 0 else -1
    x, y = x0, y0
    cells = [x + 250 * y]
    while x < xe or y != ye:
        e = (x - x0 + 0.5) * slope + y0 - 0.5 * s - y
        if abs(e) < 0.05:
            x, y = x + 1, y + s
        elif s * e < 0:
            x += 1
        else:
            y += s
        cells.append(x + 250 * y)
        assert len(cells) < 2000
    return cells


def test_routes_match_a_step_by_step_walk(spark):
    rng = random.Random(7)
    rows = []
    for ride_id in range(300):
        lon0, lon1 = (rng.uniform(NYC.west + 0.01, NYC.east - 0.01) for _ in range(2))
        lat0, lat1 = (rng.uniform(NYC.south + 0.01, NYC.north - 0.01) for _ in range(2))
        if ride_id % 10 == 0:
            lon1 = lon0
        rows.append((ride_id, True, ts("2024-03-04 10:00:00"), ts("1970-01-01 00:00:00"), lon0, lat0, lon1, lat1, 1))
    rides = spark.createDataFrame(rows, RIDE_SCHEMA)
    cells = spark.createDataFrame(rows, RIDE_SCHEMA).select(
        "ride_id",
        F.floor((74.05 - F.abs(F.col("start_lon").cast("double"))) / 0.0014).alias("x0"),
        F.floor((41.0 - F.col("start_lat").cast("double")) / 0.00125).alias("y0"),
        F.floor((74.05 - F.abs(F.col("end_lon").cast("double"))) / 0.0014).alias("xe"),
        F.floor((41.0 - F.col("end_lat").cast("double")) / 0.00125).alias("ye"),
    ).collect()
    expected = {c.ride_id: reference_walk(c.x0, c.y0, c.xe, c.ye) for c in cells}
    got = {}
    for r in ops.route_cells(rides).collect():
        got.setdefault(r.ride_id, {})[r.step] = r.cell_id
    assert {k: [v[i] for i in range(len(v))] for k, v in got.items()} == expected


def test_replay_order_is_dense_across_many_ranges(spark, data_root, in_many_ranges):
    rides = spark.read.parquet(f"{data_root}/sf0.001/ride_events.parquet")
    small = in_many_ranges(lambda: ops.order_ride_log(rides))
    whole = ops.order_ride_log(rides).collect()
    assert sorted(r.seq for r in small) == list(range(1, len(small) + 1))
    assert sorted((r.seq, r.ride_id, r.is_start) for r in small) == sorted(
        (r.seq, r.ride_id, r.is_start) for r in whole
    )
