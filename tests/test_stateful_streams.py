"""Stateful streaming operators equal their batch forms on time-ordered input."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

from test_streaming import stream_folder
from tidewater.operators import temporal, travel
from tidewater.operators import rides as ride_ops
from tidewater.streaming import jobs, state

DRAIN = {"availableNow": True}
# A made-up far-future car line that pushes the watermark past every real event.
SENTINEL_CAR_LINE = "ZZ-SENTINEL,ev-end" + ",0" * 18 + ",6.4,51.2,2100-01-01T00:00:00Z"


def run(spark, df, scratch, name, mode="append"):
    sink, ck = os.path.join(scratch, name), os.path.join(scratch, name + "-ck")
    df.writeStream.outputMode(mode).option("checkpointLocation", ck).format("parquet").trigger(**DRAIN).start(
        sink
    ).awaitTermination()
    return spark.read.parquet(sink)


def test_travel_time_stream_equals_batch(spark, data_root, scratch_dir):
    rides = spark.read.parquet(f"{data_root}/sf0.001/ride_events.parquet")
    staged = ride_ops.with_event_time(rides)
    source = stream_folder(spark, staged, scratch_dir, "event_time", 4)
    stream = jobs.read_table_stream(spark, source, jobs.RIDE_SCHEMA)
    got = run(spark, state.stream_travel_time(stream), scratch_dir, "predictions")
    expected = travel.predict_online(rides)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_low_latency_stream_matches_batch(spark, data_root, scratch_dir):
    trades = spark.read.parquet(f"{data_root}/sf0.001/trades.parquet")
    versions = spark.read.parquet(f"{data_root}/sf0.001/customer_versions.parquet")
    far = F.to_timestamp(F.lit("2100-01-01 00:00:00"))
    sentinel_trade = trades.limit(1).select(
        F.lit(-1).cast("long").alias("trade_id"), far.alias("event_time"), F.lit(-1).cast("long").alias("customer_id"),
        F.lit("made-up sentinel").alias("trade_info"), far.alias("arrival_time"),
    )
    sentinel_version = versions.limit(1).select(
        F.lit(-1).cast("long").alias("version_id"), far.alias("event_time"), F.lit(-1).cast("long").alias("customer_id"),
        F.lit("made-up sentinel").alias("customer_info"), far.alias("arrival_time"),
    )
    t_src = stream_folder(spark, trades.unionByName(sentinel_trade), os.path.join(scratch_dir, "t"), "arrival_time", 4)
    v_src = stream_folder(spark, versions.unionByName(sentinel_version), os.path.join(scratch_dir, "v"), "arrival_time", 4)
    t_stream = jobs.read_table_stream(spark, t_src, trades.schema)
    v_stream = jobs.read_table_stream(spark, v_src, versions.schema)
    out = state.stream_low_latency_enrich(t_stream, v_stream)
    sink, ck = os.path.join(scratch_dir, "enriched"), os.path.join(scratch_dir, "enriched-ck")
    query = out.writeStream.option("checkpointLocation", ck).format("parquet").trigger(processingTime="1 second").start(sink)
    expected = temporal.low_latency_enrich(trades, versions).collect()
    deadline = time.time() + 120
    got = []
    while time.time() < deadline:
        time.sleep(3)
        try:
            got = spark.read.parquet(sink).filter(F.col("customer_id") >= 0).collect()
        except Exception:
            continue
        if len(got) >= len(expected):
            break
    query.stop()
    assert sorted(map(tuple, got)) == sorted(map(tuple, expected))


def test_travel_time_stream_resumes_from_its_checkpoint(spark, data_root, scratch_dir):
    rides = spark.read.parquet(f"{data_root}/sf0.001/ride_events.parquet")
    source = stream_folder(spark, ride_ops.with_event_time(rides), os.path.join(scratch_dir, "rides"), "event_time", 5)
    sink, ck = os.path.join(scratch_dir, "pred"), os.path.join(scratch_dir, "pred-ck")

    def start(trigger):
        stream = jobs.read_table_stream(spark, source, jobs.RIDE_SCHEMA, max_files_per_trigger=1)
        out = state.stream_travel_time(stream)
        return out.writeStream.option("checkpointLocation", ck).format("parquet").trigger(**trigger).start(sink)

    first = start({"processingTime": "1 second"})
    deadline = time.time() + 60
    while time.time() < deadline and len(first.recentProgress) < 2:
        time.sleep(0.5)
    first.stop()
    start(DRAIN).awaitTermination()
    expected = travel.predict_online(rides)
    assert sorted(map(tuple, spark.read.parquet(sink).collect())) == sorted(map(tuple, expected.collect()))
