"""Stateful per-key streaming operators built on ``applyInPandasWithState``.

Spark groups each micro-batch by key and calls a function with the key's new
rows and its state; the state is kept in the checkpointed state store, so a
restarted query continues where it stopped.  Each function here keeps its
state bounded: rows wait only until the watermark passes them, and summaries
are folded into a handful of numbers.

Times in state are epoch microseconds; watermarks are milliseconds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidewater.functions import geo
from tidewater.operators.rides import cleanse_rides
from tidewater.operators.telemetry import driving_style
from tidewater.operators.temporal import NO_CUSTOMER_INFO
from tidewater.operators.travel import with_trip_features


def _micros(series: pd.Series) -> np.ndarray:
    values = pd.to_datetime(series)
    if getattr(values.dt, "tz", None) is not None:
        values = values.dt.tz_convert("UTC").dt.tz_localize(None)
    return values.to_numpy("datetime64[us]").astype(np.int64)


def _timestamps(micros) -> pd.Series:
    return pd.Series(np.asarray(micros, dtype=np.int64).astype("datetime64[us]"))


def _concat(frames: Iterator[pd.DataFrame]) -> pd.DataFrame | None:
    frames = [f for f in frames if len(f)]
    return pd.concat(frames, ignore_index=True) if frames else None


# Per-car event order ---------------------------------------------------------

CAR_VALUES = ["longitude", "latitude", "consumption", "speed", "throttle", "engine_load"]
SORT_OUTPUT = (
    "car_id string, seq long, line_id long, id string, event_time timestamp, longitude float, latitude float, "
    "consumption float, speed float, throttle float, engine_load float"
)
SORT_STATE = (
    "next_seq long, t array<long>, id array<string>, line_id array<long>, "
    + ", ".join(f"{c} array<float>" for c in CAR_VALUES)
)


def _release_in_order(key, batches, state: GroupState):
    watermark_us = state.getCurrentWatermarkMs() * 1000
    if state.exists:
        saved = state.get
        next_seq = saved[0]
        buffer = pd.DataFrame({"t": saved[1], "id": saved[2], "line_id": saved[3], **{c: saved[4 + i] for i, c in enumerate(CAR_VALUES)}})
    else:
        next_seq, buffer = 1, pd.DataFrame(columns=["t", "id", "line_id", *CAR_VALUES])
    if not state.hasTimedOut:
        new = _concat(batches)
        if new is not None:
            new = new.assign(t=_micros(new["event_time"]))
            new = new[new["t"] > watermark_us]
            buffer = pd.concat([buffer, new[["t", "id", "line_id", *CAR_VALUES]]], ignore_index=True)
    buffer = buffer.sort_values(["t", "id", "line_id"], kind="mergesort").reset_index(drop=True)
    ready = buffer[buffer["t"].astype(np.int64) <= watermark_us]
    rest = buffer[buffer["t"].astype(np.int64) > watermark_us]
    if len(ready):
        out = pd.DataFrame({
            "car_id": key[0],
            "seq": np.arange(next_seq, next_seq + len(ready), dtype=np.int64),
            "line_id": ready["line_id"].astype(np.int64).to_numpy(),
            "id": ready["id"].to_numpy(),
            "event_time": _timestamps(ready["t"]),
            **{c: ready[c].astype(np.float32).to_numpy() for c in CAR_VALUES},
        })
        next_seq += len(ready)
        yield out
    state.update((
        int(next_seq),
        rest["t"].astype(np.int64).tolist(),
        rest["id"].tolist(),
        rest["line_id"].astype(np.int64).tolist(),
        *[rest[c].astype(float).tolist() for c in CAR_VALUES],
    ))
    if len(rest):
        state.setTimeoutTimestamp(max(int(rest["t"].min()) // 1000, state.getCurrentWatermarkMs() + 1))


def sort_car_events(events: DataFrame, disorder: str = "30 seconds") -> DataFrame:
    """Emit each car's events in event-time order as the watermark passes them, numbered by ``seq``.

    Events at or below the watermark when they arrive are dropped as late.
    State per car holds only the events still above the watermark.
    """
    timed = events.withWatermark("event_time", disorder)
    return timed.groupBy("car_id").applyInPandasWithState(
        _release_in_order, SORT_OUTPUT, SORT_STATE, "append", GroupStateTimeout.EventTimeTimeout
    )


# Stop-to-stop segments -------------------------------------------------------

SEGMENT_OUTPUT = (
    "car_id string, start_time timestamp, end_time timestamp, length long, max_speed int, erraticness double"
)
SEGMENT_STATE = (
    "clock long, n long, first long, last long, top double, mean double, deviation double, "
    "t array<long>, speed array<float>, throttle array<float>"
)
BEFORE_ALL = -(1 << 62)


def _join_summaries(a: pd.Series, b: pd.Series) -> pd.Series:
    """Combine two summaries of throttle and speed; ``deviation`` is the sum of squared deviations."""
    if not a["n"] or not b["n"]:
        return a if a["n"] else b
    n, apart = a["n"] + b["n"], b["mean"] - a["mean"]
    return pd.Series({
        "n": n, "first": min(a["first"], b["first"]), "last": max(a["last"], b["last"]), "top": max(a["top"], b["top"]),
        "mean": a["mean"] + apart * b["n"] / n, "deviation": a["deviation"] + b["deviation"] + apart**2 * a["n"] * b["n"] / n,
    }, dtype=object)


def _segments_within(disorder_us: int):
    """The state function of ``stream_driving_segments`` for a tolerated disorder."""
    summary = ["n", "first", "last", "top", "mean", "deviation"]

    def segments(key, batches, state: GroupState):
        saved = state.get if state.exists else (BEFORE_ALL, 0, 0, 0, 0.0, 0.0, 0.0, [], [], [])
        clock, unfinished = saved[0], pd.Series(dict(zip(summary, saved[1:7])), dtype=object)
        new = _concat(batches)
        if new is None:
            return
        new = new.sort_values("line_id")
        t = _micros(new["event_time"])
        # The car's newest time before each event, and after the last one.
        newest = np.maximum.accumulate(np.concatenate(([clock], t)))
        clock, in_time = int(newest[-1]), newest[:-1] - t < disorder_us
        waiting = pd.DataFrame({
            "t": np.concatenate((np.asarray(saved[7], np.int64), t[in_time])),
            "speed": np.concatenate((np.asarray(saved[8], np.float32), new["speed"].to_numpy(np.float32)[in_time])),
            "throttle": np.concatenate((np.asarray(saved[9], np.float32), new["throttle"].to_numpy(np.float32)[in_time])),
        })
        # No event of these times can be in time any more.
        done = waiting["t"] <= clock - disorder_us
        ready, waiting = waiting[done], waiting[~done]
        stops = np.unique(ready["t"][ready["speed"] == 0])
        moving = ready[~ready["t"].isin(stops)].astype({"throttle": "float64", "speed": "float64"})
        grouped = moving.groupby(np.searchsorted(stops, moving["t"]))
        found = grouped.agg(n=("t", "size"), first=("t", "min"), last=("t", "max"), top=("speed", "max"), mean=("throttle", "mean"), spread=("throttle", lambda x: x.var(ddof=0)))
        found["deviation"] = found["spread"] * found["n"]
        found = found[summary].astype(object)
        if unfinished["n"]:
            found.loc[0] = _join_summaries(unfinished, found.loc[0]) if 0 in found.index else unfinished
        closed = found[found.index < len(stops)].sort_index()
        if len(closed):
            yield pd.DataFrame({
                "car_id": key[0],
                "start_time": _timestamps(closed["first"]),
                "end_time": _timestamps(closed["last"]),
                "length": closed["n"].to_numpy(np.int64),
                "max_speed": np.trunc(np.clip(closed["top"].to_numpy(np.float64), -2**31, 2**31 - 1)).astype(np.int32),
                "erraticness": np.sqrt((closed["deviation"] / closed["n"]).to_numpy(np.float64)),
            })
        rest = found.loc[len(stops)] if len(stops) in found.index else pd.Series(dict.fromkeys(summary, 0))
        state.update((
            clock, int(rest["n"]), int(rest["first"]), int(rest["last"]), float(rest["top"]), float(rest["mean"]), float(rest["deviation"]),
            waiting["t"].tolist(), waiting["speed"].astype(float).tolist(), waiting["throttle"].astype(float).tolist(),
        ))

    return segments


def stream_driving_segments(events: DataFrame, disorder_seconds: int = 30) -> DataFrame:
    """Stop-to-stop segments of a telemetry stream, emitted once no event in time can change them.

    An event is late, and dropped, if its car has already sent one at least
    ``disorder_seconds`` newer, in the order of ``line_id``.  Each car's newest time
    is kept in state rather than left to a watermark, which moves between batches,
    so cuts and restarts change nothing.  A car that never stops keeps the summary
    of its open segment and the events of its last seconds.
    """
    columns = events.select("car_id", "line_id", "event_time", "speed", "throttle")
    segments = columns.groupBy("car_id").applyInPandasWithState(
        _segments_within(disorder_seconds * 1_000_000), SEGMENT_OUTPUT, SEGMENT_STATE, "append", GroupStateTimeout.NoTimeout
    )
    return segments.withColumn("style", driving_style(F.col("erraticness")))


# Online travel-time model ----------------------------------------------------

PREDICTION_OUTPUT = "ride_id long, cell_id int, bucket int, predicted_minutes int"
MODEL_STATE = "n long, sxx double, sxy double"


def _predict(key, batches, state: GroupState):
    n, sxx, sxy = state.get if state.exists else (0, 0.0, 0.0)
    rows = _concat(batches)
    if rows is None:
        return
    rows = rows.assign(t=_micros(rows["event_time"]), kind=np.where(rows["is_start"], 0, 1))
    rows = rows.sort_values(["t", "kind", "ride_id"], kind="mergesort")
    is_end = rows["kind"].to_numpy() == 1
    x = rows["distance"].to_numpy(dtype=np.float64)
    y = rows["minutes"].to_numpy(dtype=np.float64)
    add_n = np.where(is_end, 1, 0)
    add_xx = np.where(is_end, x * x, 0.0)
    add_xy = np.where(is_end, x * y, 0.0)
    cn = n + np.cumsum(add_n) - add_n
    cxx = sxx + np.cumsum(add_xx) - add_xx
    cxy = sxy + np.cumsum(add_xy) - add_xy
    with np.errstate(divide="ignore", invalid="ignore"):
        estimate = np.round(cxy / cxx * x, 9)
    usable = (cn >= 2) & (cxx != 0) & np.isfinite(estimate)
    predicted = np.where(usable, np.trunc(np.clip(np.where(usable, estimate, 0), -2**31, 2**31 - 1)), -1).astype(np.int32)
    starts = ~is_end
    state.update((int(n + add_n.sum()), float(sxx + add_xx.sum()), float(sxy + add_xy.sum())))
    if starts.any():
        yield pd.DataFrame({
            "ride_id": rows["ride_id"].to_numpy(np.int64)[starts],
            "cell_id": np.full(int(starts.sum()), key[0], dtype=np.int32),
            "bucket": np.full(int(starts.sum()), key[1], dtype=np.int32),
            "predicted_minutes": predicted[starts],
        })


def stream_travel_time(rides: DataFrame, grid: geo.Grid = geo.NYC) -> DataFrame:
    """Online travel-time predictions over a ride stream.

    State per (destination cell, direction bucket) is the model's three sums.
    Each micro-batch is replayed in event order (START before END, then ride
    id); across batches rows are used in arrival order.
    """
    feats = with_trip_features(cleanse_rides(rides, grid), grid).withColumn("event_time", geo.event_time())
    rows = feats.select("cell_id", "bucket", "ride_id", "is_start", "event_time", "distance", "minutes")
    return rows.groupBy("cell_id", "bucket").applyInPandasWithState(
        _predict, PREDICTION_OUTPUT, MODEL_STATE, "append", GroupStateTimeout.NoTimeout
    )


# Low-latency trade enrichment ------------------------------------------------

ENRICHED_OUTPUT = (
    "trade_id long, arrival_time timestamp, is_final boolean, event_time timestamp, customer_id long, "
    "trade_info string, version_id long, customer_info string"
)
JOIN_STATE = (
    "v_t array<long>, v_id array<long>, v_info array<string>, v_arrival array<long>, "
    "p_id array<long>, p_t array<long>, p_arrival array<long>, p_info array<string>"
)


class _VersionIndex:
    """Versions of one customer sorted by (event time, version id) for as-of lookups."""

    def __init__(self, versions: pd.DataFrame):
        ordered = versions.sort_values(["t", "id"], kind="mergesort")
        self.t = ordered["t"].to_numpy(np.int64)
        self.id = ordered["id"].to_numpy(np.int64)
        self.arrival = ordered["arrival"].to_numpy(np.int64)
        self.info = ordered["info"].to_numpy(object)

    def newest(self, at_us: int, arrived_by_us: int | None = None):
        """The newest version at or before ``at_us`` (that arrived by ``arrived_by_us``)."""
        i = int(np.searchsorted(self.t, at_us, side="right")) - 1
        while i >= 0 and arrived_by_us is not None and self.arrival[i] > arrived_by_us:
            i -= 1
        if i < 0:
            return None, NO_CUSTOMER_INFO
        info = self.info[i]
        return int(self.id[i]), (None if info is None or (isinstance(info, float) and np.isnan(info)) else info)


def _enrich(key, batches, state: GroupState):
    watermark_us = state.getCurrentWatermarkMs() * 1000
    if state.exists:
        vt, vid, vinfo, varr, pid, pt, parr, pinfo = state.get
    else:
        vt, vid, vinfo, varr, pid, pt, parr, pinfo = ([] for _ in range(8))
    versions = pd.DataFrame({"t": vt, "id": vid, "info": vinfo, "arrival": varr})
    pending = pd.DataFrame({"trade_id": pid, "t": pt, "arrival": parr, "info": pinfo})
    out = []
    if not state.hasTimedOut:
        new = _concat(batches)
        if new is not None:
            new = new.assign(t=_micros(new["event_time"]), arrival=_micros(new["arrival_time"]))
            v = new[new["side"] == 0]
            versions = pd.concat(
                [versions, pd.DataFrame({"t": v["t"], "id": v["version_id"], "info": v["customer_info"], "arrival": v["arrival"]})],
                ignore_index=True,
            )
            trades = new[new["side"] == 1].sort_values(["arrival", "trade_id"], kind="mergesort")
            index = _VersionIndex(versions)
            for row in trades.itertuples(index=False):
                version_id, info = index.newest(row.t, row.arrival)
                out.append((row.trade_id, row.arrival, False, row.t, key[0], row.trade_info, version_id, info))
            pending = pd.concat(
                [pending, pd.DataFrame({"trade_id": trades["trade_id"], "t": trades["t"], "arrival": trades["arrival"], "info": trades["trade_info"]})],
                ignore_index=True,
            )
    due = pending[pending["t"] <= watermark_us].sort_values(["t", "arrival", "trade_id"], kind="mergesort")
    index = _VersionIndex(versions)
    for row in due.itertuples(index=False):
        version_id, info = index.newest(row.t)
        out.append((row.trade_id, row.arrival, True, row.t, key[0], row.info, version_id, info))
    pending = pending[pending["t"] > watermark_us]
    below = versions[versions["t"] < watermark_us]
    keep = versions["t"] >= watermark_us
    if not below.empty:
        newest_below = below.sort_values(["t", "id"], kind="mergesort").index[-1]
        keep |= versions.index == newest_below
    versions = versions[keep]
    if out:
        trade_id, arrival, is_final, t, customer, info_text, version_id, customer_info = zip(*out)
        yield pd.DataFrame({
            "trade_id": np.asarray(trade_id, dtype=np.int64),
            "arrival_time": _timestamps(arrival),
            "is_final": np.asarray(is_final, dtype=bool),
            "event_time": _timestamps(t),
            "customer_id": np.asarray(customer, dtype=np.int64),
            "trade_info": list(info_text),
            "version_id": pd.array([None if v is None else int(v) for v in version_id], dtype="Int64"),
            "customer_info": list(customer_info),
        })
    state.update((
        versions["t"].astype(np.int64).tolist(), versions["id"].astype(np.int64).tolist(),
        [None if pd.isna(i) else i for i in versions["info"]], versions["arrival"].astype(np.int64).tolist(),
        pending["trade_id"].astype(np.int64).tolist(), pending["t"].astype(np.int64).tolist(),
        pending["arrival"].astype(np.int64).tolist(), pending["info"].tolist(),
    ))
    if len(pending):
        state.setTimeoutDuration(1000)


def stream_low_latency_enrich(trades: DataFrame, versions: DataFrame, disorder: str = "30 minutes") -> DataFrame:
    """Enrich every trade at once with the versions known at its arrival, then again when the
    watermark passes its event time.

    Both inputs carry a watermark; they are tagged and unioned and grouped by
    customer.  State keeps every version at or above the watermark plus the
    newest one below it, and the trades still waiting for their final answer,
    which are finalized oldest first.  A processing-time timeout wakes idle
    customers so their pending trades are finalized; late rows are not dropped.
    """
    t = trades.withWatermark("event_time", disorder).select(
        "customer_id", "event_time", "arrival_time", F.lit(1).alias("side"), "trade_id", "trade_info",
        F.lit(None).cast("long").alias("version_id"), F.lit(None).cast("string").alias("customer_info"),
    )
    v = versions.withWatermark("event_time", disorder).select(
        "customer_id", "event_time", "arrival_time", F.lit(0).alias("side"), F.lit(None).cast("long").alias("trade_id"),
        F.lit(None).cast("string").alias("trade_info"), "version_id", "customer_info",
    )
    return t.unionByName(v).groupBy("customer_id").applyInPandasWithState(
        _enrich, ENRICHED_OUTPUT, JOIN_STATE, "append", GroupStateTimeout.ProcessingTimeTimeout
    )
