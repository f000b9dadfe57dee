"""Message topics (Kafka): stream readers and writers with the record layout the jobs use.

A Kafka record arrives as ``key BINARY, value BINARY, topic, partition, offset, timestamp,
timestampType``.  The jobs work on that layout renamed to ``msg_key, msg_value, topic,
kafka_partition, kafka_offset, broker_ts, ts_type``, which is also how captured topic tables
are stored, so a job runs unchanged on a live topic or on a captured table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.functions.time import be_long_bytes, epoch_ms


def read_topic(spark: SparkSession, servers: str, topic: str, starting: str = "earliest",
               options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to a topic as a stream, starting at ``earliest``, ``latest`` or JSON offsets.

    A restarted query resumes from its checkpoint, not from a consumer group.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return as_records(reader.load())


def as_records(kafka_df: DataFrame) -> DataFrame:
    """Rename the Kafka source columns to the record layout used by the jobs."""
    return kafka_df.select(
        F.col("key").alias("msg_key"), F.col("value").alias("msg_value"), "topic",
        F.col("partition").cast("int").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"), F.col("timestamp").alias("broker_ts"),
        F.col("timestampType").alias("ts_type"))


def to_topic_records(df: DataFrame, value: str, topic: str, key_ms: str | None = None) -> DataFrame:
    """Project rows to the Kafka sink layout ``key BINARY, value STRING, topic STRING``.

    ``key_ms`` names a BIGINT column written as an 8-byte big-endian key.
    """
    key = be_long_bytes(F.col(key_ms)) if key_ms else F.lit(None).cast("binary")
    return df.select(key.alias("key"), F.col(value).cast("string").alias("value"),
                     F.lit(topic).alias("topic"))


def write_topic(records: DataFrame, servers: str, checkpoint: str, trigger_once: bool = False):
    """Start a stream writing ``key, value, topic`` rows to Kafka (at-least-once delivery)."""
    writer = (records.writeStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("checkpointLocation", checkpoint))
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def broker_millis(df: DataFrame) -> DataFrame:
    """Add the broker record time as epoch milliseconds and whole epoch seconds."""
    ms = epoch_ms("broker_ts")
    return df.withColumn("event_ms", ms).withColumn("epoch_s", F.floor(ms / 1000).cast("bigint"))
