"""Message topics: frames with Kafka's ``key`` and ``value`` columns and their writers.

Publishing uses Spark's Kafka sink when the connector is on the class path.
Without it, a topic is a folder of Parquet files with the same columns, which
keeps jobs and tests runnable on a single machine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MESSAGE_SCHEMA = "key binary, value string"
HEADERS_TYPE = "array<struct<key:string,value:binary>>"
# The message header that names the row a message was made from.
ORIGIN = "origin"


def as_messages(df: DataFrame, value: str = "value", key: str | None = None) -> DataFrame:
    """Project to topic messages: ``key`` (null when not given) and string ``value``."""
    k = F.col(key).cast("binary") if key else F.lit(None).cast("binary")
    return df.select(k.alias("key"), F.col(value).cast("string").alias("value"))


def row_position() -> Column:
    """Where a row of a Parquet stream stands: its file and its number there."""
    return F.concat_ws(":", "_metadata.file_path", "_metadata.row_index")


def with_origin(messages: DataFrame, position: str = "position") -> DataFrame:
    """Turn the column ``position`` into a header; a batch that is published again has equal headers."""
    header = F.struct(F.lit(ORIGIN).alias("key"), F.col(position).cast("binary").alias("value"))
    return messages.withColumn("headers", F.array(header)).drop(position)


def _messages(spark: SparkSession, topic: str, servers: str | None, starting: str) -> DataFrame:
    """Stream a topic as (key, value, headers, timestamp, position)."""
    if servers:
        raw = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting)
            .option("includeHeaders", "true")
            .load()
        )
        position = F.concat_ws(":", "topic", "partition", "offset")
        return raw.select("key", F.col("value").cast("string").alias("value"), "headers", "timestamp", position.alias("position"))
    files = spark.readStream.schema(f"{MESSAGE_SCHEMA}, headers {HEADERS_TYPE}").parquet(topic)
    return files.select("*", F.col("_metadata.file_modification_time").alias("timestamp"), row_position().alias("position"))


def read_topic(spark: SparkSession, topic: str, servers: str | None = None, starting: str = "earliest") -> DataFrame:
    """Stream a topic's messages as (key, value, position); a Parquet folder when ``servers`` is None."""
    return _messages(spark, topic, servers, starting).select("key", "value", "position")


def drop_repeats(messages: DataFrame, within: str = "1 hour") -> DataFrame:
    """Keep one message of those with the same origin that arrive ``within`` this time of each other.

    A broker stores a batch again when its publisher stops before the batch is
    committed.  Messages without an origin are never repeats.
    """
    named = F.get(F.filter("headers", lambda h: h["key"] == ORIGIN), F.lit(0))["value"].cast("string")
    marked = messages.withColumn("origin", F.coalesce(named, F.concat(F.lit("at "), "position")))
    return marked.withWatermark("timestamp", within).dropDuplicatesWithinWatermark(["origin"]).drop("origin")


def read_topic_once(
    spark: SparkSession, topic: str, servers: str | None = None, starting: str = "earliest", within: str = "1 hour"
) -> DataFrame:
    """As ``read_topic``, without the messages that a restarted publisher has repeated."""
    return drop_repeats(_messages(spark, topic, servers, starting), within).select("key", "value", "position")


def publish(messages: DataFrame, topic: str, checkpoint: str, servers: str | None = None, trigger_once: bool = True):
    """Start a streaming query that publishes messages; the checkpoint makes restarts resume exactly."""
    writer = messages.writeStream.option("checkpointLocation", checkpoint)
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    if servers:
        return writer.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).start()
    return writer.format("parquet").option("path", topic).start()
