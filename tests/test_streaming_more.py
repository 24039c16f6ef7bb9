"""More streaming jobs against their batch forms."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from test_streaming import ordered_rides, stream_folder, with_sentinel
from tidewater.operators import rides as ride_ops
from tidewater.operators import text as text_ops
from tidewater.streaming import jobs

DRAIN = {"availableNow": True}


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_hourly_counts_stream_equals_batch(spark, data_root, scratch_dir):
    rides = ordered_rides(spark, data_root)
    source = stream_folder(spark, with_sentinel(spark, rides), scratch_dir, "event_time", 4)
    sink, ck = os.path.join(scratch_dir, "hourly"), os.path.join(scratch_dir, "ck")
    jobs.start_hourly_cell_counts(spark, source, sink, ck, DRAIN).awaitTermination()
    assert rows(spark.read.parquet(sink)) == rows(ride_ops.hourly_cell_counts(rides.drop("event_time")))


def test_topic_chain_gives_popular_places(spark, data_root, scratch_dir):
    rides = ordered_rides(spark, data_root)
    source = stream_folder(spark, with_sentinel(spark, rides), scratch_dir, "event_time", 3)
    topic = os.path.join(scratch_dir, "topic")
    jobs.start_ride_cleansing_to_topic(spark, source, topic, os.path.join(scratch_dir, "ck1"), trigger=DRAIN).awaitTermination()
    sink = os.path.join(scratch_dir, "places")
    jobs.start_popular_places_from_topic(spark, topic, sink, os.path.join(scratch_dir, "ck2"), trigger=DRAIN).awaitTermination()
    expected = ride_ops.popular_places(rides.drop("event_time"))
    assert rows(spark.read.parquet(sink)) == rows(expected)
    messages = spark.read.parquet(topic)
    assert messages.filter(F.col("key").isNotNull()).count() == 0
    assert messages.count() == ride_ops.cleanse_rides(rides).count() + 1


def test_integer_lines_stream_writes_text(spark, data_root, scratch_dir):
    lines = spark.read.parquet(f"{data_root}/odd/text_lines.parquet")
    source = stream_folder(spark, lines, scratch_dir, "line_id", 2)
    sink, ck = os.path.join(scratch_dir, "ints"), os.path.join(scratch_dir, "ck")
    jobs.start_integer_lines_export(spark, source, sink, ck, DRAIN).awaitTermination()
    got = sorted(r.value for r in spark.read.text(sink).collect())
    assert got == sorted(r.text for r in text_ops.integer_lines(lines).collect())


def test_places_stream_into_a_search_index(spark, data_root, scratch_dir):
    import json

    rides = ordered_rides(spark, data_root)
    source = stream_folder(spark, with_sentinel(spark, rides), scratch_dir, "event_time", 3)
    out = os.path.join(scratch_dir, "bulk")
    os.makedirs(out)

    def factory():
        import uuid

        def send(body):
            with open(os.path.join(out, uuid.uuid4().hex), "w") as f:
                f.write(body)

        return send

    jobs.start_popular_places_to_index(spark, source, factory, os.path.join(scratch_dir, "ck"), DRAIN).awaitTermination()
    actions = []
    for name in os.listdir(out):
        with open(os.path.join(out, name)) as f:
            lines = f.read().splitlines()
        assert len(lines) <= 20
        actions += [json.loads(line)["index"] for line in lines[0::2]]
    expected = ride_ops.popular_places(rides.drop("event_time")).count()
    assert len({a["_id"] for a in actions}) == len(actions) == expected
    assert all(a["_index"] == "nyc-places" and a["_type"] == "popular-locations" for a in actions)


def test_low_latency_entry_point_runs(spark, data_root, scratch_dir):
    import time

    trades = spark.read.parquet(f"{data_root}/sf0.001/trades.parquet")
    versions = spark.read.parquet(f"{data_root}/sf0.001/customer_versions.parquet")
    t_src, v_src = os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "v")
    trades.write.parquet(t_src)
    versions.write.parquet(v_src)
    sink = os.path.join(scratch_dir, "enriched")
    query = jobs.start_low_latency_enrichment(spark, t_src, v_src, sink, os.path.join(scratch_dir, "ck"))
    deadline = time.time() + 60
    while time.time() < deadline and not query.recentProgress:
        time.sleep(0.5)
    time.sleep(2)
    query.stop()
    provisional = spark.read.parquet(sink).filter(~F.col("is_final"))
    assert provisional.count() == trades.count()
