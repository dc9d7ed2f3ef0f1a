"""Kafka as the message bus: map Kafka records to and from the MESSAGE schema.

A Kafka record has ``key``, ``value``, ``topic``, ``partition``, ``offset``, ``timestamp`` and
``headers`` (array of key and binary value). The message id is the record's position
(topic-partition-offset), its publish time the record timestamp, and its headers the record headers
decoded as UTF-8, the last value winning for a repeated key. Reading and writing need Spark's Kafka
connector on the classpath; the frame mappings themselves are plain column expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import columns as C
from eventide.schemas import HEADER_ID, MESSAGE_COLUMNS


def from_kafka_frame(records: DataFrame) -> DataFrame:
    """Kafka records (batch or stream) as MESSAGE rows."""
    entries = F.transform(
        F.coalesce(F.col("headers"), F.array().cast("array<struct<key:string,value:binary>>")),
        lambda h: F.struct(h["key"].alias("key"), h["value"].cast("string").alias("value")),
    )
    return records.select(
        F.concat_ws("-", F.col("topic"), F.col("partition").cast("string"), F.col("offset").cast("string")).alias("message_id"),
        F.col("timestamp").alias("publish_time"),
        F.map_from_entries(C.last_value_per_key(entries)).alias("headers"),
        F.col("value").alias("data"),
    )


def to_kafka_frame(messages: DataFrame) -> DataFrame:
    """MESSAGE-like rows (headers, data) as Kafka records keyed by the event id, so all copies of one
    event land in the same Kafka partition."""
    return messages.select(
        F.try_element_at(F.col("headers"), F.lit(HEADER_ID)).cast("binary").alias("key"),
        F.col("data").alias("value"),
        F.transform(
            F.map_entries("headers"), lambda e: F.struct(e["key"].alias("key"), e["value"].cast("binary").alias("value"))
        ).alias("headers"),
    )


def read_kafka_messages(spark: SparkSession, servers: str, topic: str, stream: bool = True,
                        starting_offsets: str = "earliest") -> DataFrame:
    """Messages of a Kafka topic, as a stream (default) or a batch."""
    reader = spark.readStream if stream else spark.read
    records = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("includeHeaders", "true")
        .load()
    )
    return from_kafka_frame(records).select(*MESSAGE_COLUMNS)


def write_kafka_messages(messages: DataFrame, servers: str, topic: str) -> None:
    """Publish messages (headers, data) to a Kafka topic in one batch."""
    (
        to_kafka_frame(messages).write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )
