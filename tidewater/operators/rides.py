"""Ride event operators: cleansing, cell binning, popular places and replay order.

A ride log holds two events per ride, START and END, both carrying the ride's
start and end coordinates.  Every function here takes a ride DataFrame with
the columns ``ride_id, is_start, start_time, end_time, start_lon, start_lat,
end_lon, end_lat, passenger_cnt`` and works on batch and streaming input alike
unless its docstring says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions import geo
from tidewater.functions.geo import NYC, Grid
from tidewater.operators.ordered import dense_sequence

RIDE_COLUMNS = [
    "ride_id", "is_start", "start_time", "end_time",
    "start_lon", "start_lat", "end_lon", "end_lat", "passenger_cnt",
]

# Event order of a ride log: event time, START before END, then ride id.
def replay_order() -> list[Column]:
    return [F.col("event_time").asc(), F.col("is_start").desc(), F.col("ride_id").asc()]


def cleanse_rides(rides: DataFrame, grid: Grid = NYC) -> DataFrame:
    """Keep rides whose start and end points both lie inside the grid's box.

    Rows pass through unchanged, repeats included; the filter is pushed down to
    the Parquet scan as far as Catalyst can.
    """
    return rides.filter(geo.ride_in_box(grid))


def with_event_time(rides: DataFrame) -> DataFrame:
    """Add ``event_time``: start_time for START rows, end_time for END rows."""
    return rides.withColumn("event_time", geo.event_time())


def annotate_cells(rides: DataFrame, at: str = "event", grid: Grid = NYC) -> DataFrame:
    """Tag every ride event with its grid cell and the cell's centre, without filtering.

    ``at`` picks the point: ``event`` (START by pickup, END by drop-off),
    ``start`` or ``end``.  Points off the grid get cells off the grid; a NaN
    coordinate gives null cell and centre.
    """
    lon, lat = geo.event_point(at)
    lon_d, lat_d = lon.cast("double"), lat.cast("double")
    valid = ~F.isnan(lon_d) & ~F.isnan(lat_d)
    x, y = geo.cell_x(lon_d, grid), geo.cell_y(lat_d, grid)
    return rides.select(
        "ride_id",
        "is_start",
        geo.event_time().alias("event_time"),
        F.when(valid, geo.cell_id_of(x, y, grid)).alias("cell_id"),
        F.when(valid, geo.center_lon_of_x(x, grid)).alias("cell_lon"),
        F.when(valid, geo.center_lat_of_y(y, grid)).alias("cell_lat"),
    )


def binned_events(rides: DataFrame, at: str = "event", grid: Grid = NYC) -> DataFrame:
    """Project rides to (event_time, cell_id, is_start), binning by the chosen point."""
    lon, lat = geo.event_point(at)
    return rides.select(
        geo.event_time().alias("event_time"),
        geo.cell_id(lon, lat, grid).alias("cell_id"),
        F.col("is_start"),
    )


def _interval_micros(text: str) -> int:
    amount, unit = text.split()
    factor = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit.rstrip("s").lower()]
    return int(float(amount) * factor * 1_000_000)


def _finish_counts(counts: DataFrame, min_count: int, grid: Grid) -> DataFrame:
    return counts.filter(F.col("cnt") >= min_count).select(
        F.col("cell_id"),
        F.col("window_end"),
        F.col("is_start"),
        geo.center_lon("cell_id", grid).alias("lon"),
        geo.center_lat("cell_id", grid).alias("lat"),
        F.col("cnt"),
    )


def windowed_cell_counts(
    events: DataFrame,
    size: str,
    slide: str | None = None,
    min_count: int = 1,
    grid: Grid = NYC,
    watermark: str | None = None,
) -> DataFrame:
    """Count binned events per (cell, window, kind) and keep groups with ``cnt >= min_count``.

    Windows are epoch-aligned and half-open; a sliding window counts each
    event in ``size / slide`` windows.  The result carries the window end and
    the FLOAT centre of the cell.

    For a streaming input pass ``watermark`` (the tolerated disorder) and write
    in append mode: each window is emitted once, when the watermark passes its
    end.  In batch, when the slide divides the size, events are first counted
    per slide-long pane and each pane's count is then added to the windows
    that contain it, so the map side hashes one row per event instead of one
    per (event, window).
    """
    size_us = _interval_micros(size)
    slide_us = _interval_micros(slide) if slide else size_us
    if not events.isStreaming and size_us == slide_us:
        end = F.timestamp_micros((F.floor(F.unix_micros("event_time") / F.lit(slide_us)) + 1) * F.lit(slide_us))
        counts = events.groupBy("cell_id", end.alias("window_end"), "is_start").agg(F.count(F.lit(1)).alias("cnt"))
        return _finish_counts(counts, min_count, grid)
    if not events.isStreaming and size_us % slide_us == 0:
        pane = F.floor(F.unix_micros("event_time") / F.lit(slide_us))
        panes = events.groupBy(pane.alias("pane"), "cell_id", "is_start").agg(F.count(F.lit(1)).alias("n"))
        spans = F.sequence(F.lit(1).cast("long"), F.lit(size_us // slide_us).cast("long"))
        expanded = panes.select("cell_id", "is_start", "n", F.explode(spans).alias("k"), "pane").select(
            "cell_id", "is_start", "n",
            F.timestamp_micros((F.col("pane") + F.col("k")) * F.lit(slide_us)).alias("window_end"),
        )
        counts = expanded.groupBy("cell_id", "window_end", "is_start").agg(F.sum("n").cast("long").alias("cnt"))
        return _finish_counts(counts, min_count, grid)
    if watermark:
        events = events.withWatermark("event_time", watermark)
    window = F.window("event_time", size, slide) if slide else F.window("event_time", size)
    counts = events.groupBy(window.alias("window"), "cell_id", "is_start").agg(F.count(F.lit(1)).alias("cnt"))
    return _finish_counts(counts.withColumn("window_end", F.col("window.end")), min_count, grid)


def popular_places(
    rides: DataFrame,
    size: str = "15 minutes",
    slide: str = "5 minutes",
    min_count: int = 20,
    at: str = "event",
    cleanse: bool = True,
    grid: Grid = NYC,
    watermark: str | None = None,
) -> DataFrame:
    """Grid cells where at least ``min_count`` rides started or ended within a sliding window.

    ``cleanse=False`` skips the box test, for sources that are already clean.
    """
    if cleanse:
        rides = cleanse_rides(rides, grid)
    events = binned_events(rides, at, grid)
    return windowed_cell_counts(events, size, slide, min_count, grid, watermark)


def hourly_cell_counts(rides: DataFrame, grid: Grid = NYC, watermark: str | None = None) -> DataFrame:
    """Tumbling one-hour counts of starts and ends per cell, every non-empty group kept."""
    events = binned_events(cleanse_rides(rides, grid), "event", grid)
    return windowed_cell_counts(events, "1 hour", None, 1, grid, watermark)


def order_ride_log(rides: DataFrame) -> DataFrame:
    """Number the whole log ``seq = 1..n`` by event time, START first, then ride id.

    The sequence is computed range by range of this order (see
    ``operators.ordered``), so no single task sees the whole log.  Batch only.
    """
    numbered = dense_sequence(with_event_time(rides), [], replay_order())
    return numbered.select("seq", *RIDE_COLUMNS, "event_time")


def _walk_batch(batches, columns: int):
    """Walk every ride of each Arrow batch one step at a time, all rides of the batch together."""
    import numpy as np
    import pandas as pd

    for pdf in batches:
        if pdf.empty:
            continue
        ids = pdf["ride_id"].to_numpy(np.int64)
        x0, y0 = pdf["x0"].to_numpy(np.int64), pdf["y0"].to_numpy(np.int64)
        xe, ye = pdf["xe"].to_numpy(np.int64), pdf["ye"].to_numpy(np.int64)
        slope = (ye - y0).astype(np.float64) / ((xe - x0).astype(np.float64) + 1e-8)
        sign = np.where(slope > 0, 1, -1).astype(np.int64)
        limit = (xe - x0) + np.abs(ye - y0)
        x, y = x0.copy(), y0.copy()
        out_id, out_step, out_cell = [ids], [np.zeros(len(ids), np.int64)], [x + columns * y]
        active = np.nonzero(~((x >= xe) & (y == ye)))[0]
        step = 0
        while active.size:
            step += 1
            xa, ya, sa = x[active], y[active], sign[active]
            e = (xa - x0[active] + 0.5) * slope[active] + y0[active] - 0.5 * sa - ya
            diagonal = np.abs(e) < 0.05
            east = (sa * e) < 0
            nx = np.where(diagonal | east, xa + 1, xa)
            ny = np.where(diagonal, ya + sa, np.where(east, ya, ya + sa))
            x[active], y[active] = nx, ny
            out_id.append(ids[active])
            out_step.append(np.full(active.size, step, np.int64))
            out_cell.append(nx + columns * ny)
            if np.any(step > limit[active]):
                raise ValueError("route walk did not reach its end cell")
            active = active[~((nx >= xe[active]) & (ny == ye[active]))]
        yield pd.DataFrame(
            {
                "ride_id": np.concatenate(out_id),
                "step": np.concatenate(out_step).astype(np.int32),
                "cell_id": np.concatenate(out_cell).astype(np.int32),
            }
        )


def route_cells(rides: DataFrame, grid: Grid = NYC) -> DataFrame:
    """Cells crossed by each ride's straight line, one row per (ride_id, step).

    Rides with a row inside the box are taken once, from their START row when
    present.  Spark filters, picks one row per ride and partitions the rides;
    the walk itself advances all rides of an Arrow batch together with numpy,
    one step per loop, because each step depends on the previous one.  The walk starts at the western end (or the start point when both
    ends share a column); at each step it moves diagonally when the line passes
    near the cell corner, east when the line leaves through the east side and
    north or south otherwise, until it reaches the end cell.
    """
    inside = cleanse_rides(rides, grid)
    points = inside.groupBy("ride_id").agg(
        F.max_by(
            F.struct("start_lon", "start_lat", "end_lon", "end_lat"), F.col("is_start").cast("int")
        ).alias("p")
    )
    sx, sy = geo.cell_x(F.col("p.start_lon"), grid), geo.cell_y(F.col("p.start_lat"), grid)
    ex, ey = geo.cell_x(F.col("p.end_lon"), grid), geo.cell_y(F.col("p.end_lat"), grid)
    ends = points.select(
        "ride_id", sx.alias("sx"), sy.alias("sy"), ex.alias("ex"), ey.alias("ey")
    )
    swap = F.col("ex") < F.col("sx")
    ends = ends.select(
        "ride_id",
        F.when(swap, F.col("ex")).otherwise(F.col("sx")).alias("x0"),
        F.when(swap, F.col("ey")).otherwise(F.col("sy")).alias("y0"),
        F.when(swap, F.col("sx")).otherwise(F.col("ex")).alias("xe"),
        F.when(swap, F.col("sy")).otherwise(F.col("ey")).alias("ye"),
    )
    columns = grid.columns
    return ends.mapInPandas(
        lambda batches: _walk_batch(batches, columns), "ride_id long, step int, cell_id int"
    )


def rides_in_progress(rides: DataFrame, every: str = "5 minutes", grid: Grid = NYC) -> DataFrame:
    """Rides and passengers under way at every full ``every`` of UTC time.

    A ride counts at an instant when start_time <= instant < end_time.  Rides come
    from their END rows inside the box; repeated rows count once.
    """
    step = _interval_micros(every)
    ends = cleanse_rides(rides, grid).filter(~F.col("is_start")).dropDuplicates(["ride_id"])
    first, last = [F.ceil(F.unix_micros(c) / F.lit(step)) for c in ("start_time", "end_time")]
    under_way = ends.select("passenger_cnt", first.alias("first"), (last - 1).alias("last")).filter("first <= last")
    instants = under_way.select("passenger_cnt", F.explode(F.sequence("first", "last")).alias("n"))
    return instants.groupBy(F.timestamp_micros(F.col("n") * F.lit(step)).alias("instant")).agg(
        F.count("*").alias("rides"), F.sum(F.coalesce("passenger_cnt", F.lit(0))).cast("long").alias("passengers")
    )


def overdue_rides(rides: DataFrame, limit: str = "2 hours") -> DataFrame:
    """Rides still open ``limit`` after their start, as far as the log reaches: END lost, or a long trip."""
    latest = rides.agg(F.max(F.unix_micros(geo.event_time()))).first()[0]
    start = F.col("is_start")
    per_ride = rides.groupBy("ride_id").agg(
        F.min(F.when(start, F.col("start_time"))).alias("start_time"), F.min(F.when(~start, F.col("end_time"))).alias("end_time")
    )
    due = per_ride.withColumn("due_time", F.timestamp_micros(F.unix_micros("start_time") + F.lit(_interval_micros(limit))))
    still_open = F.col("end_time").isNull() | (F.col("end_time") > F.col("due_time"))
    return due.filter(still_open & (F.unix_micros("due_time") <= F.lit(latest))).select("ride_id", "start_time", "due_time", "end_time")


def trip_revenue(trips: DataFrame, grid: Grid = NYC) -> DataFrame:
    """Trips, revenue and tips per pickup cell inside the grid's box and UTC hour of day.

    ``trips`` has ``pickup``, ``lon``, ``lat`` and the decimals ``tip`` and ``total``.
    """
    hour = (F.floor(F.unix_seconds("pickup") / 3600) % 24).cast("int").alias("hour")
    inside = trips.filter(geo.in_box("lon", "lat", grid))
    return inside.groupBy(geo.cell_id("lon", "lat", grid).alias("cell_id"), hour).agg(
        F.count("*").alias("trips"),
        F.sum("total").cast("decimal(20,2)").alias("revenue"),
        F.sum("tip").cast("decimal(20,2)").alias("tips"),
    )
