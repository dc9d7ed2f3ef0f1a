"""Publishing application events: stamp, encode and write them to a message folder topic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import ingest as ops
from eventide.sources import tables

PUBLISHED_COLUMNS = [
    "outbox_id", "message_id", "event_id", "type", "source", "customer", "event_timestamp", "headers", "data",
]


def publish_outbox(
    spark: SparkSession,
    outbox: DataFrame,
    log_path: str,
    topic: str,
    batch_id: str,
    source: str = "publisher",
    now: dt.datetime | None = None,
) -> DataFrame:
    """Stamp each waiting event (new UUID, ``now`` to the millisecond, ``source``), encode it as a binary
    message with event.id and event.timestamp headers, and publish it to ``topic``.

    The stamped messages are first written to a publish log, because ids are random: the topic folder
    and the returned rows are both read from that one log, so they always agree, and a publish that is
    run again for the same batch reuses its log instead of drawing new ids."""
    now = now or dt.datetime.now(dt.timezone.utc)
    log_folder = f"{log_path.rstrip('/')}/batch={batch_id}"
    if not tables.path_exists(spark, f"{log_folder}/_SUCCESS"):
        stamped = ops.stamp_events(outbox, source=source, now=now)
        encoded = ops.encode_messages(stamped, keep=["outbox_id", "id", "type", "source", "customer", "timestamp"])
        log = encoded.select(
            "outbox_id",
            F.concat(F.lit(f"{batch_id}-"), F.col("outbox_id").cast("string")).alias("message_id"),
            F.col("id").alias("event_id"),
            "type",
            "source",
            "customer",
            F.col("timestamp").alias("event_timestamp"),
            "headers",
            "data",
        )
        log.write.mode("overwrite").parquet(log_folder)
    published = spark.read.parquet(log_folder).select(*PUBLISHED_COLUMNS)
    folder = f"{topic.rstrip('/')}/batch={batch_id}"
    if not tables.path_exists(spark, f"{folder}/_SUCCESS"):
        published.select(
            "message_id", F.current_timestamp().alias("publish_time"), "headers", "data"
        ).write.mode("overwrite").parquet(folder)
    return published
