"""The ingest and rollup jobs as checkpointed Structured Streaming queries.

Both read a message folder topic as a file stream and do their work in ``foreachBatch``:

* Deduplication keeps, inside a micro-batch, the earliest copy per key (as the batch job does), and
  drops a key already kept by an earlier micro-batch within the dedup horizon of publish_time. Kept
  keys are remembered for a day of processing, in a ring of hourly slots of which the oldest is written
  over, and sorted by publish_time, so that a micro-batch reads only row groups that its horizon touches.
* Every write of micro-batch ``n`` goes to partitions named after ``n`` with dynamic overwrite, so a
  micro-batch replayed after a crash rewrites its own files and adds nothing.
* No event-time watermark is used for aggregation: an event of any lateness adds a partial row for
  its own minute, and readers merge partials.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from eventide.operators import ingest as ops
from eventide.plans.ingest import IngestOutputs, result_rows, write_outputs
from eventide.plans.rollup import partial_rows
from eventide.sources import tables

DEDUP_HORIZON = dt.timedelta(minutes=10)
#: Hours for which the keys of kept messages are remembered, by the time they were processed.
KEYS_KEPT_HOURS = 24
KEPT_KEYS = "_key string, publish_time timestamp, slot int, batch string"
INGEST_PERIOD_SECONDS = 90
ROLLUP_PERIOD_SECONDS = 60


@dataclass(frozen=True)
class StreamFolders:
    """Checkpoint and bookkeeping folders of one stream."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def kept_keys(self) -> str:
        return f"{self.root}/kept_keys"

    @property
    def results(self) -> str:
        return f"{self.root}/results"

    @property
    def last_batch(self) -> str:
        return f"{self.root}/last_batch"


def _horizon(delta: dt.timedelta):
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(delta.total_seconds()))


def dedup_micro_batch(
    spark: SparkSession, batch: DataFrame, key_table: str, batch_id: str, processed_at: dt.datetime,
    horizon: dt.timedelta = DEDUP_HORIZON,
) -> DataFrame:
    """Deduplicate one micro-batch against itself and against keys kept by earlier micro-batches.

    A row is dropped when an earlier micro-batch of the last day kept its key less than ``horizon`` of
    publish_time before (or after) it. Kept keys are recorded under this micro-batch's id, in the slot of the
    hour in which it is processed. Returns the kept messages (with their ``_key``) persisted; the caller
    unpersists them when done."""
    deduped = ops.dedup_messages(batch).withColumn("_key", ops.dedup_key()).persist(StorageLevel.MEMORY_AND_DISK)
    kept = deduped
    if tables.path_exists(spark, key_table):
        # Collected as microseconds: a local Python time would be ambiguous when clocks change.
        first, last = deduped.agg(F.unix_micros(F.min("publish_time")), F.unix_micros(F.max("publish_time"))).first()
        if first is not None:
            lo = F.timestamp_micros(F.lit(first)) - _horizon(horizon)
            hi = F.timestamp_micros(F.lit(last)) + _horizon(horizon)
            earlier = (
                spark.read.schema(KEPT_KEYS).parquet(key_table)
                .where(F.col("batch") != batch_id)
                .where(F.col("publish_time").between(lo, hi))
                .select(F.col("_key").alias("_seen_key"), F.col("publish_time").alias("_seen_time"))
            )
            clash = (
                (deduped["_key"] == earlier["_seen_key"])
                & (deduped["publish_time"] > earlier["_seen_time"] - _horizon(horizon))
                & (deduped["publish_time"] < earlier["_seen_time"] + _horizon(horizon))
            )
            kept = deduped.join(earlier, clash, "left_anti").persist(StorageLevel.MEMORY_AND_DISK)
            kept.count()  # read before the slot may be written over
    _remember_keys(spark, kept, key_table, batch_id, processed_at)
    if kept is not deduped:
        deduped.unpersist()
    return kept


def _remember_keys(spark: SparkSession, kept: DataFrame, key_table: str, batch_id: str, processed_at: dt.datetime) -> None:
    """Write a micro-batch's keys to its hour's slot; the first of an hour replaces what the slot held before."""
    hour = int(processed_at.timestamp() // 3600)
    slot = f"{key_table}/slot={hour % (KEYS_KEPT_HOURS + 1)}"
    current = tables.read_marker(spark, f"{slot}/_hour") == str(hour)
    (
        kept.select("_key", "publish_time", F.lit(batch_id).alias("batch"))
        .sortWithinPartitions("publish_time")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic" if current else "static")
        .partitionBy("batch")
        .parquet(slot)
    )
    if not current:
        tables.write_marker(spark, f"{slot}/_hour", str(hour))


def _message_stream(spark: SparkSession, source, max_files_per_trigger: int | None) -> DataFrame:
    if isinstance(source, DataFrame):
        return source
    return tables.read_messages(spark, source, stream=True, max_files_per_trigger=max_files_per_trigger)


def dedup_stream(messages: DataFrame, horizon: dt.timedelta = DEDUP_HORIZON) -> DataFrame:
    """Stream deduplication with Spark's own state store: a key seen within ``horizon`` of publish_time
    is dropped, state expires with the publish_time watermark. Within a micro-batch the first copy
    processed is kept (not necessarily the earliest); ``dedup_micro_batch`` keeps the earliest."""
    minutes = max(int(horizon.total_seconds() // 60), 1)
    keyed = messages.withColumn("_key", ops.dedup_key())
    return (
        keyed.withWatermark("publish_time", f"{minutes} minutes")
        .dropDuplicatesWithinWatermark(["_key"])
        .drop("_key")
    )


def micro_batch_time(spark: SparkSession, folders: StreamFolders, batch_id: str) -> dt.datetime:
    """The processing time of a micro-batch, recorded the first time it runs and reused when it is
    replayed, so a replay writes its dead letters into the same receive-day partitions. Only the last
    micro-batch can be replayed, so only its time is kept."""
    last, _, at = (tables.read_marker(spark, folders.last_batch) or "").partition(" ")
    if last == batch_id:
        return dt.datetime.fromisoformat(at)
    now = dt.datetime.now(dt.timezone.utc)
    tables.write_marker(spark, folders.last_batch, f"{batch_id} {now.isoformat()}")
    return now


def ingest_micro_batch(spark: SparkSession, batch: DataFrame, outputs: IngestOutputs, folders: StreamFolders,
                       batch_id: str, horizon: dt.timedelta = DEDUP_HORIZON) -> None:
    """One micro-batch of the ingest stream: dedup, decode and validate once, then the three writes and
    the per-message result rows, all keyed by the micro-batch id."""
    received_at = micro_batch_time(spark, folders, batch_id)
    kept = dedup_micro_batch(spark, batch, folders.kept_keys, batch_id, received_at, horizon)
    staged = ops.validate_events(ops.decode_messages(kept.drop("_key"))).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_outputs(spark, staged, outputs, batch_id, received_at)
        (
            result_rows(staged).withColumn("batch", F.lit(batch_id))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch").parquet(folders.results)
        )
    finally:
        staged.unpersist()
        kept.unpersist()


def start_ingest_stream(
    spark: SparkSession,
    source,
    outputs: IngestOutputs,
    folders: StreamFolders,
    period_seconds: int = INGEST_PERIOD_SECONDS,
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
    horizon: dt.timedelta = DEDUP_HORIZON,
):
    """Start the ingest stream over a message folder (or any streaming DataFrame of messages, such as
    ``eventide.sources.kafka.read_kafka_messages``); loads the tables every ``period_seconds`` (or
    processes what is there and stops, with ``available_now``). Returns the StreamingQuery."""
    stream = _message_stream(spark, source, max_files_per_trigger)

    def run(batch: DataFrame, n: int) -> None:
        ingest_micro_batch(batch.sparkSession, batch, outputs, folders, f"stream-{n}", horizon)

    writer = stream.writeStream.foreachBatch(run).option("checkpointLocation", folders.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=f"{period_seconds} seconds")
    return writer.start()


def ingest_stream_results(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """Per kept message: message_id, format, event_id, error, over all micro-batches so far."""
    return spark.read.parquet(folders.results).select("message_id", "format", "event_id", "error")


def rollup_micro_batch(spark: SparkSession, batch: DataFrame, rules: DataFrame, intervals_path: str,
                       folders: StreamFolders, batch_id: str, horizon: dt.timedelta = DEDUP_HORIZON) -> None:
    """One micro-batch of the rollup stream: dedup by event id, decode, and append one partial row per
    (series, event minute, arrival minute) to the interval store."""
    processed_at = micro_batch_time(spark, folders, batch_id)
    kept = dedup_micro_batch(spark, batch, folders.kept_keys, batch_id, processed_at, horizon)
    try:
        decoded = ops.decode_messages(kept.drop("_key")).where(F.col("event").isNotNull())
        events = decoded.select(*ops.event_columns("event"), "publish_time")
        tables.write_intervals(partial_rows(events, rules), intervals_path, batch_id)
    finally:
        kept.unpersist()


def start_rollup_stream(
    spark: SparkSession,
    source,
    rules: DataFrame,
    intervals_path: str,
    folders: StreamFolders,
    period_seconds: int = ROLLUP_PERIOD_SECONDS,
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
    horizon: dt.timedelta = DEDUP_HORIZON,
):
    """Start the rollup stream over the republished topic (a folder or a streaming DataFrame of
    messages); ``rules`` must be normalized already."""
    stream = _message_stream(spark, source, max_files_per_trigger)

    def run(batch: DataFrame, n: int) -> None:
        rollup_micro_batch(batch.sparkSession, batch, rules, intervals_path, folders, f"stream-{n}", horizon)

    writer = stream.writeStream.foreachBatch(run).option("checkpointLocation", folders.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=f"{period_seconds} seconds")
    return writer.start()
