"""Structured Streaming forms of the jobs.

Each ``start_*`` function builds the streaming plan from the same operators as
the batch job, starts it and returns the ``StreamingQuery``.  Every query has
a checkpoint folder: after a stop, starting it again with the same folder
resumes from the last committed micro-batch.  File sinks are exactly-once on
their own.  ``foreachBatch`` sinks append rows tagged with the batch id, and
their readers collapse the identical rows that a replayed batch would add, so
nothing is ever deleted.

``trigger`` is a dict passed to ``DataStreamWriter.trigger`` (for example
``{"availableNow": True}`` to drain the input and stop, or
``{"processingTime": "1 second"}``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.operators import rides as ride_ops
from tidewater.operators import telemetry
from tidewater.operators import text as text_ops
from tidewater.sources import car_log, ride_log
from tidewater.sinks import topics
from tidewater.streaming.snapshots import merge_batch

RIDE_SCHEMA = (
    "ride_id bigint, is_start boolean, start_time timestamp, end_time timestamp, start_lon float, "
    "start_lat float, end_lon float, end_lat float, passenger_cnt smallint"
)
LINE_SCHEMA = "line_id bigint, line string"

RIDE_DISORDER = "60 seconds"
CAR_DISORDER = "30 seconds"


def read_table_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a folder in arrival (file modification) order."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _start(df: DataFrame, sink: str, checkpoint: str, mode: str, trigger: dict | None, fmt: str = "parquet") -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).format(fmt)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start(sink)


def start_ride_cleansing(spark, source: str, sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Stream ride events, keep those inside the city box and append them to a Parquet folder."""
    rides = read_table_stream(spark, source, RIDE_SCHEMA)
    timed = ride_ops.with_event_time(rides).withWatermark("event_time", RIDE_DISORDER)
    return _start(ride_ops.cleanse_rides(timed).drop("event_time"), sink, checkpoint, "append", trigger)


def start_popular_places(
    spark, source: str, sink: str, checkpoint: str, trigger: dict | None = None, **options
) -> StreamingQuery:
    """Popular places over streamed ride events; each window is appended once, when it closes."""
    rides = read_table_stream(spark, source, RIDE_SCHEMA)
    places = ride_ops.popular_places(rides, watermark=RIDE_DISORDER, **options)
    return _start(places, sink, checkpoint, "append", trigger)


def start_hourly_cell_counts(spark, source: str, sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Tumbling one-hour cell counts over streamed ride events, appended when each hour closes."""
    rides = read_table_stream(spark, source, RIDE_SCHEMA)
    return _start(ride_ops.hourly_cell_counts(rides, watermark=RIDE_DISORDER), sink, checkpoint, "append", trigger)


def start_popular_places_from_topic(
    spark, topic: str, sink: str, checkpoint: str, servers: str | None = None, trigger: dict | None = None
) -> StreamingQuery:
    """Popular places over ride messages of a topic read from the earliest offset, with no box test.

    Unparsable messages are skipped here; ``start_ride_topic_quarantine`` keeps them.
    By default a micro-batch runs every second, so offsets, window state and
    the watermark are committed to the checkpoint once a second.
    """
    messages = topics.read_topic(spark, topic, servers, starting="earliest")
    lines = messages.select(F.lit(None).cast("long").alias("line_id"), F.col("value").alias("line"))
    rides = ride_log.valid_rows(ride_log.parse_ride_lines(lines), ride_ops.RIDE_COLUMNS)
    places = ride_ops.popular_places(rides, cleanse=False, watermark=RIDE_DISORDER)
    return _start(places, sink, checkpoint, "append", trigger or {"processingTime": "1 second"})


def start_ride_topic_quarantine(
    spark, topic: str, sink: str, checkpoint: str, servers: str | None = None, trigger: dict | None = None
) -> StreamingQuery:
    """Append the topic's messages that hold no valid ride, with their position and the reason."""
    messages = topics.read_topic(spark, topic, servers, starting="earliest")
    # The parser hands on a line's id, here the whole message.
    lines = messages.select(F.struct("position", "value").alias("line_id"), F.col("value").alias("line"))
    rejected = ride_log.parse_ride_lines(lines).filter(F.col("error").isNotNull())
    return _start(rejected.select("line_id.*", "error"), sink, checkpoint, "append", trigger)


def start_ride_cleansing_to_topic(
    spark, source: str, topic: str, checkpoint: str, servers: str | None = None, trigger: dict | None = None
) -> StreamingQuery:
    """Publish cleansed rides as 9-field text messages with no key.

    After a stop, a broker can hold the last batch twice; ``topics.read_topic_once``
    tells by the messages' origin.  A folder never holds a batch twice.
    """
    events = read_table_stream(spark, source, RIDE_SCHEMA).withColumn("position", topics.row_position())
    rides = ride_ops.cleanse_rides(events)
    value = ride_log.format_ride_lines(rides).alias("value")
    messages = topics.with_origin(rides.select(F.lit(None).cast("binary").alias("key"), value, "position"))
    writer = messages.writeStream.option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    if servers:
        return writer.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).start()
    return writer.format("parquet").start(topic)


def start_topic_relay(
    spark, source_topic: str, target_topic: str, checkpoint: str, servers: str | None = None, trigger: dict | None = None
) -> StreamingQuery:
    """Republish every message of one topic unchanged, with a null key, to another.

    The checkpoint stores the consumed offsets, so a restart continues with the
    first batch that was not committed.  A broker may then hold this batch twice;
    ``topics.read_topic_once`` tells by the messages' origin.
    """
    messages = topics.read_topic(spark, source_topic, servers, starting="earliest")
    relayed = topics.with_origin(messages.withColumn("key", F.lit(None).cast("binary")))
    writer = relayed.writeStream.option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    if servers:
        return writer.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", target_topic).start()
    return writer.format("parquet").start(target_topic)


def start_driving_sessions(spark, source: str, sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Driving sessions over streamed telemetry lines, each appended once its gap has passed."""
    events = car_log.car_events(read_table_stream(spark, source, LINE_SCHEMA))
    sessions = telemetry.driving_sessions(events, watermark=CAR_DISORDER)
    return _start(sessions, sink, checkpoint, "append", trigger)


def start_word_count(spark, source: str, sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Running word counts; each batch appends the words whose count changed, tagged by batch id.

    The current count of a word is its row with the highest ``batch_id``
    (see ``latest_word_counts``).
    """
    lines = read_table_stream(spark, source, LINE_SCHEMA)
    counts = text_ops.word_count(lines)

    def append_changes(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(os.path.join(sink, f"batch_id={batch_id}"))

    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(append_changes)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def latest_word_counts(spark: SparkSession, sink: str) -> DataFrame:
    """Current count per word from the changes written by ``start_word_count``."""
    changes = spark.read.parquet(sink)
    return changes.groupBy("word").agg(F.max_by("cnt", "batch_id").alias("cnt"))


def start_resumable_ride_ingest(
    spark, source: str, landed: str, quarantined: str, checkpoint: str, trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Land raw ride log files (line_id, line) into a ride table, resuming after any stop.

    Two queries read the same files: one appends the valid rows to ``landed``,
    the other the rejected lines with their reason to ``quarantined``.  Each
    uses a file sink, whose commit log in the sink folder and offsets in its
    checkpoint make every line land exactly once however often it restarts.
    """
    def parsed():
        lines = read_table_stream(spark, source, LINE_SCHEMA, max_files_per_trigger)
        return ride_log.parse_ride_lines(lines)

    valid = ride_log.valid_rows(parsed(), ride_log.PARSED_COLUMNS)
    rejected = ride_log.quarantine(parsed())
    return (
        _start(valid, landed, os.path.join(checkpoint, "landed"), "append", trigger),
        _start(rejected, quarantined, os.path.join(checkpoint, "quarantined"), "append", trigger),
    )


def start_integer_lines_export(spark, source: str, sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Write one text line per integer-valued input line (a text folder).

    ``start_integer_lines_quarantine`` keeps the other lines.
    """
    lines = read_table_stream(spark, source, LINE_SCHEMA)
    values = text_ops.integer_lines(lines).select(F.col("text").alias("value"))
    return _start(values, sink, checkpoint, "append", trigger, fmt="text")


def start_integer_lines_quarantine(spark, source: str, sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append the lines that ``start_integer_lines_export`` leaves out, with the reason."""
    lines = read_table_stream(spark, source, LINE_SCHEMA)
    return _start(text_ops.rejected_integer_lines(lines), sink, checkpoint, "append", trigger)


VERSION_SCHEMA = (
    "version_id bigint, event_time timestamp, customer_id bigint, customer_info string, arrival_time timestamp"
)


def start_customer_snapshot(
    spark, source: str, snapshot_root: str, checkpoint: str, trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Upsert arriving customer versions into the table that ``snapshots.previous_snapshot`` reads.

    Per customer the newest event time wins, then the highest version id.  A batch
    rewrites only the buckets of its customers.  Merging is order-free and a
    replayed batch changes nothing, so the result equals a full rebuild.
    """
    versions = read_table_stream(spark, source, VERSION_SCHEMA, max_files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch, batch_id, snapshot_root)

    writer = versions.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def start_popular_places_to_index(
    spark, source: str, transport_factory, checkpoint: str, trigger: dict | None = None, batch_size: int = 10
) -> StreamingQuery:
    """Index popular places as search documents as each window closes (stable ids make retries safe)."""
    from tidewater.sinks.search_index import index_documents, place_documents

    rides = read_table_stream(spark, source, RIDE_SCHEMA)
    places = ride_ops.popular_places(rides, watermark=RIDE_DISORDER)

    def send(batch: DataFrame, batch_id: int) -> None:
        index_documents(place_documents(batch), transport_factory, batch_size)

    writer = places.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(send)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def start_car_speed_series(
    spark, source: str, transport_factory, checkpoint: str, trigger: dict | None = None, measurement: str = "car_speed"
) -> StreamingQuery:
    """Write each car event's speed as a time-series point; equal series and time overwrite in the store."""
    from tidewater.sinks.series import write_points

    events = car_log.car_events(read_table_stream(spark, source, LINE_SCHEMA))
    points = telemetry.speed_series(events, measurement)

    def send(batch: DataFrame, batch_id: int) -> None:
        write_points(batch, transport_factory)

    writer = points.writeStream.option("checkpointLocation", checkpoint).foreachBatch(send)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def start_car_event_sort(spark, source: str, sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Each car's telemetry released in event-time order as the 30 s watermark passes it."""
    from tidewater.streaming.state import sort_car_events

    events = car_log.car_events(read_table_stream(spark, source, LINE_SCHEMA))
    return _start(sort_car_events(events, CAR_DISORDER), sink, checkpoint, "append", trigger)


def start_driving_segments(spark, source: str, sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Stop-to-stop driving segments of a telemetry stream, with bounded state per car."""
    from tidewater.streaming.state import stream_driving_segments

    events = car_log.car_events(read_table_stream(spark, source, LINE_SCHEMA))
    return _start(stream_driving_segments(events), sink, checkpoint, "append", trigger)


def start_travel_time_prediction(
    spark, source: str, sink: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Online travel-time predictions; the model sums live in checkpointed state.

    The default trigger runs a micro-batch every 5 seconds, so model state is
    checkpointed at that cadence and a restart resumes with it.
    """
    from tidewater.streaming.state import stream_travel_time

    rides = read_table_stream(spark, source, RIDE_SCHEMA)
    return _start(stream_travel_time(rides), sink, checkpoint, "append", trigger or {"processingTime": "5 seconds"})


def start_low_latency_enrichment(
    spark, trades_source: str, versions_source: str, sink: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Provisional and final enrichment of a trade stream with a customer-version stream."""
    from tidewater.streaming.state import stream_low_latency_enrich

    trades = read_table_stream(spark, trades_source, "trade_id bigint, event_time timestamp, customer_id bigint, trade_info string, arrival_time timestamp")
    versions = read_table_stream(spark, versions_source, VERSION_SCHEMA)
    out = stream_low_latency_enrich(trades, versions)
    return _start(out, sink, checkpoint, "append", trigger or {"processingTime": "1 second"})
