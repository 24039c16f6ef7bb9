"""What replayed batches and rejected rows leave behind."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import ParseException

from tidewater.operators.temporal import latest_versions
from tidewater.operators.text import rejected_integer_lines
from tidewater.sinks import topics
from tidewater.sources import ride_log
from tidewater.streaming import jobs, snapshots

DRAIN = {"availableNow": True}


def versions(spark, rows):
    cells = [(v, f"2024-01-01 00:00:{second:02}", c, f"v{v}") for v, second, c in rows]
    frame = spark.createDataFrame(cells, "version_id long, event_time string, customer_id long, customer_info string")
    return frame.selectExpr("version_id", "timestamp(event_time) event_time", "customer_id", "customer_info", "timestamp(event_time) arrival_time")


def newest(frame):
    return sorted((r.customer_id or -1, r.version_id) for r in frame.collect())


def test_small_batch_rewrites_few_buckets(spark, scratch_dir):
    root = os.path.join(scratch_dir, "customers")
    assert snapshots.previous_snapshot(spark, root) is None
    first = versions(spark, [(i, i % 50, i % 200) for i in range(400)] + [(900, 3, None)])
    second = versions(spark, [(1000, 59, 7), (1001, 0, 7), (1002, 59, 5000)])
    snapshots.merge_batch(first, 0, root, buckets=64)
    assert newest(snapshots.previous_snapshot(spark, root)) == newest(latest_versions(first))
    for _ in range(2):
        # The second time is a replay.
        snapshots.merge_batch(second, 1, root)
        assert newest(snapshots.previous_snapshot(spark, root)) == newest(latest_versions(first.union(second)))
    assert len([d for d in os.listdir(f"{root}/data/version=1") if d.startswith("bucket=")]) <= 2
    assert newest(snapshots.previous_snapshot(spark, root, before=1)) == newest(latest_versions(first))
    snapshots.merge_batch(second.limit(0), 2, root)
    assert newest(snapshots.previous_snapshot(spark, root)) == newest(latest_versions(first.union(second)))


def test_only_a_missing_table_counts_as_empty(spark, monkeypatch):
    monkeypatch.setattr(snapshots, "MANIFEST", "bucket no_such_type")
    with pytest.raises(ParseException):
        snapshots.previous_snapshot(spark, "anywhere")


def test_reader_drops_what_a_restarted_publisher_repeats(spark, scratch_dir):
    source, target = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "out")
    values = [f"message {i % 40}" for i in range(50)]
    spark.createDataFrame([(None, v) for v in values], topics.MESSAGE_SCHEMA).repartition(3).write.parquet(source)
    # A lost checkpoint makes the publisher send everything again.
    for checkpoint in ("a", "b"):
        folder = os.path.join(target, checkpoint)
        jobs.start_topic_relay(spark, source, folder, os.path.join(scratch_dir, checkpoint), trigger=DRAIN).awaitTermination()
    # Messages of other publishers have no origin.
    spark.createDataFrame([(None, "same"), (None, "same")], topics.MESSAGE_SCHEMA).coalesce(1).write.parquet(os.path.join(target, "c"))
    everything = os.path.join(target, "*")
    for name, read, expected in (
        ("once", topics.read_topic_once, values + ["same"] * 2), ("all", topics.read_topic, values * 2 + ["same"] * 2)
    ):
        sink = os.path.join(scratch_dir, name)
        query = read(spark, everything).writeStream.option("checkpointLocation", sink + "-state").trigger(**DRAIN).format("parquet").start(sink)
        query.awaitTermination()
        assert sorted(r.value for r in spark.read.parquet(sink).collect()) == sorted(expected)


def test_rejected_rows_are_kept(spark, data_root, scratch_dir):
    lines = spark.read.parquet(f"{data_root}/odd/text_lines.parquet").select("line_id", "line")
    source, topic = os.path.join(scratch_dir, "lines"), os.path.join(scratch_dir, "topic")
    lines.write.parquet(source)
    sink = os.path.join(scratch_dir, "no-integers")
    jobs.start_integer_lines_quarantine(spark, source, sink, sink + "-state", DRAIN).awaitTermination()
    expected = rejected_integer_lines(lines)
    assert sorted(map(str, spark.read.parquet(sink).select(expected.columns).collect())) == sorted(map(str, expected.collect()))

    rides = spark.read.parquet(f"{data_root}/odd/ride_lines.parquet").select("line_id", "line")
    rides.selectExpr("cast(null AS binary) key", "line value").write.parquet(topic)
    sink = os.path.join(scratch_dir, "no-rides")
    jobs.start_ride_topic_quarantine(spark, topic, sink, sink + "-state", trigger=DRAIN).awaitTermination()
    got, expected = spark.read.parquet(sink), ride_log.quarantine(ride_log.parse_ride_lines(rides))
    assert got.count() == expected.count() == got.select("position").distinct().count() > 0
