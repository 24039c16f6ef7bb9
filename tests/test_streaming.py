"""Streaming jobs produce the batch result; restarts from the checkpoint lose and repeat nothing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tidewater.operators import rides as ride_ops
from tidewater.plans import rides as ride_jobs
from tidewater.plans import text as text_jobs
from tidewater.plans import trades as trade_jobs
from tidewater.sources import ride_log
from tidewater.streaming import jobs
from tidewater.streaming.snapshots import previous_snapshot

DRAIN = {"availableNow": True}


def split_into_files(df, folder: str, key: str, parts: int) -> None:
    """Write ``df`` as ``parts`` Parquet files in ascending ``key`` order, oldest file first."""
    bounds = df.select(F.percentile_approx(key, [i / parts for i in range(1, parts)]).alias("b")).first()["b"]
    lower = None
    for i, upper in enumerate([*bounds, None]):
        part = df
        if lower is not None:
            part = part.filter(F.col(key) > lower)
        if upper is not None:
            part = part.filter(F.col(key) <= upper)
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part={i:03d}"))
        lower = upper
    return None


def stream_folder(spark, df, scratch: str, key: str, parts: int) -> str:
    """A folder whose files a stream source reads one per trigger, in key order."""
    staging = os.path.join(scratch, "staging")
    split_into_files(df, staging, key, parts)
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    for i in range(parts):
        part_dir = os.path.join(staging, f"part={i:03d}")
        for name in sorted(os.listdir(part_dir)):
            if name.endswith(".parquet"):
                os.link(os.path.join(part_dir, name), os.path.join(source, f"{i:03d}-{name}"))
                os.utime(os.path.join(source, f"{i:03d}-{name}"), (1_000_000 + i, 1_000_000 + i))
    return source


def ordered_rides(spark, data_root):
    rides = spark.read.parquet(f"{data_root}/sf0.01/ride_events.parquet")
    return ride_ops.with_event_time(rides)


def with_sentinel(spark, rides):
    """Append a ride far in the future inside the box so every real window closes."""
    sentinel = spark.createDataFrame(
        [(-1, True, "2100-01-01 00:00:00", "1970-01-01 00:00:00", -73.99, 40.75, -73.98, 40.76, 1)],
        "ride_id bigint, is_start boolean, start_time string, end_time string, start_lon float, start_lat float, "
        "end_lon float, end_lat float, passenger_cnt smallint",
    ).select(
        "ride_id", "is_start", F.to_timestamp("start_time").alias("start_time"), F.to_timestamp("end_time").alias("end_time"),
        "start_lon", "start_lat", "end_lon", "end_lat", "passenger_cnt",
    )
    return rides.unionByName(ride_ops.with_event_time(sentinel))


def test_popular_places_stream_equals_batch_on_ordered_input(spark, data_root, scratch_dir):
    rides = ordered_rides(spark, data_root)
    source = stream_folder(spark, with_sentinel(spark, rides), scratch_dir, "event_time", 6)
    sink, ck = os.path.join(scratch_dir, "places"), os.path.join(scratch_dir, "ck")
    jobs.start_popular_places(spark, source, sink, ck, DRAIN, min_count=5).awaitTermination()
    streamed = spark.read.parquet(sink)
    batch = ride_ops.popular_places(rides.drop("event_time"), min_count=5)
    assert streamed.count() > 0
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))


def test_ride_cleansing_stream_keeps_every_row(spark, data_root, scratch_dir):
    rides = spark.read.parquet(f"{data_root}/sf0.001/ride_events.parquet")
    source = stream_folder(spark, ride_ops.with_event_time(rides), scratch_dir, "event_time", 3)
    sink, ck = os.path.join(scratch_dir, "clean"), os.path.join(scratch_dir, "ck")
    jobs.start_ride_cleansing(spark, source, sink, ck, DRAIN).awaitTermination()
    got = spark.read.parquet(sink)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, ride_ops.cleanse_rides(rides).collect()))


def test_resumable_ingest_survives_restarts(spark, data_root, scratch_dir):
    lines = spark.read.parquet(f"{data_root}/sf0.001/ride_lines.parquet")
    source = stream_folder(spark, lines, scratch_dir, "line_id", 5)
    landed, bad, ck = (os.path.join(scratch_dir, n) for n in ("landed", "bad", "ck"))
    for _ in range(3):
        for query in jobs.start_resumable_ride_ingest(spark, source, landed, bad, ck, DRAIN, max_files_per_trigger=2):
            query.awaitTermination()
    got = spark.read.parquet(landed)
    expected = ride_jobs.ride_log_parse(spark, f"{data_root}/sf0.001")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
    parsed = ride_log.parse_ride_lines(lines)
    assert spark.read.parquet(bad).count() == ride_log.quarantine(parsed).count()


def test_word_count_stream_continues_after_restart(spark, data_root, scratch_dir):
    lines = spark.read.parquet(f"{data_root}/sf0.001/text_lines.parquet")
    source = stream_folder(spark, lines, scratch_dir, "line_id", 4)
    sink, ck = os.path.join(scratch_dir, "counts"), os.path.join(scratch_dir, "ck")
    jobs.start_word_count(spark, source, sink, ck, {"availableNow": True}).awaitTermination()
    jobs.start_word_count(spark, source, sink, ck, {"availableNow": True}).awaitTermination()
    got = jobs.latest_word_counts(spark, sink)
    expected = text_jobs.word_count(spark, f"{data_root}/sf0.001")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_topic_relay_republishes_each_message_once(spark, data_root, scratch_dir):
    lines = spark.read.parquet(f"{data_root}/sf0.001/text_lines.parquet")
    topic_in = os.path.join(scratch_dir, "topic-in")
    lines.select(F.lit(None).cast("binary").alias("key"), F.col("line").alias("value")).write.parquet(topic_in)
    topic_out, ck = os.path.join(scratch_dir, "topic-out"), os.path.join(scratch_dir, "ck")
    jobs.start_topic_relay(spark, topic_in, topic_out, ck, trigger=DRAIN).awaitTermination()
    jobs.start_topic_relay(spark, topic_in, topic_out, ck, trigger=DRAIN).awaitTermination()
    got = sorted(r.value for r in spark.read.parquet(topic_out).collect())
    assert got == sorted(r.line for r in lines.collect())


def test_customer_snapshot_upsert_equals_rebuild(spark, data_root, scratch_dir):
    versions = spark.read.parquet(f"{data_root}/sf0.001/customer_versions.parquet")
    source = stream_folder(spark, versions, scratch_dir, "arrival_time", 4)
    root, ck = os.path.join(scratch_dir, "snapshot"), os.path.join(scratch_dir, "ck")
    jobs.start_customer_snapshot(spark, source, root, ck, DRAIN, max_files_per_trigger=1).awaitTermination()
    got = previous_snapshot(spark, root)
    expected = trade_jobs.customer_snapshot_upsert(spark, f"{data_root}/sf0.001")
    assert sorted(map(tuple, got.select(*expected.columns).collect())) == sorted(map(tuple, expected.collect()))


@pytest.mark.parametrize("batch", [1, 3])
def test_index_documents_in_bulk_batches(spark, data_root, tmp_path, batch):
    from tidewater.sinks.search_index import index_documents, place_documents

    places = ride_jobs.popular_places(spark, f"{data_root}/sf0.01")
    docs = place_documents(places)
    out = str(tmp_path / "bulk")
    os.makedirs(out)

    def factory():
        import uuid

        def send(body):
            with open(os.path.join(out, f"{uuid.uuid4().hex}.ndjson"), "w") as f:
                f.write(body)

        return send

    index_documents(docs, factory, batch_size=batch)
    ids = []
    for name in os.listdir(out):
        with open(os.path.join(out, name)) as f:
            lines = f.read().splitlines()
        assert len(lines) <= 2 * batch
        ids += [line for line in lines[0::2]]
    assert len(ids) == docs.count() == docs.select("doc_id").distinct().count()


def test_resumable_ingest_stopped_mid_stream(spark, data_root, scratch_dir):
    import time

    lines = spark.read.parquet(f"{data_root}/sf0.001/ride_lines.parquet")
    source = stream_folder(spark, lines, scratch_dir, "line_id", 6)
    landed, bad, ck = (os.path.join(scratch_dir, n) for n in ("landed", "bad", "ck"))
    first = jobs.start_resumable_ride_ingest(
        spark, source, landed, bad, ck, {"processingTime": "1 second"}, max_files_per_trigger=1
    )
    deadline = time.time() + 60
    while time.time() < deadline and len(first[0].recentProgress) < 2:
        time.sleep(0.5)
    for query in first:
        query.stop()
    partial = spark.read.parquet(landed).count()
    for query in jobs.start_resumable_ride_ingest(spark, source, landed, bad, ck, DRAIN, max_files_per_trigger=1):
        query.awaitTermination()
    got = spark.read.parquet(landed)
    expected = ride_jobs.ride_log_parse(spark, f"{data_root}/sf0.001")
    assert 0 < partial < expected.count()
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
