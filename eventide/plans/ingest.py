"""The ingest job as a batch: deduplicate, decode, validate, then store, dead-letter and republish.

One decode feeds three outputs. The decoded and validated batch is written once as a staging table,
so the Python codec runs once per message and a lost executor only recomputes its own staging tasks;
the event table, the dead-letter table and the republished topic are all derived from that table.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import ingest as ops
from eventide.sources import tables


@dataclass(frozen=True)
class IngestOutputs:
    """Where one ingest deployment keeps its outputs (all folders, usually on shared storage)."""

    root: str

    @property
    def events(self) -> str:
        return f"{self.root}/events"

    @property
    def dead_letters(self) -> str:
        return f"{self.root}/dead_letters"

    @property
    def republished(self) -> str:
        return f"{self.root}/republished"

    def received_at(self, batch_id: str) -> str:
        return f"{self.root}/received_at/batch={batch_id}"

    def staged(self, batch_id: str) -> str:
        return f"{self.root}/staged/batch={batch_id}"


def recorded_time(spark: SparkSession, marker: str) -> dt.datetime:
    """The processing time of a batch, recorded at ``marker`` the first time it runs and reused when it
    runs again, so that a rerun writes its dead letters into the same receive-day partitions."""
    if not tables.path_exists(spark, f"{marker}/_SUCCESS"):
        now = dt.datetime.now(dt.timezone.utc)
        spark.createDataFrame([(now,)], "received_at timestamp").coalesce(1).write.mode("overwrite").parquet(marker)
    # Collected as microseconds: a local Python time would be ambiguous when clocks change.
    micros = spark.read.parquet(marker).select(F.unix_micros("received_at")).first()[0]
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)


RESULT_COLUMNS = ["message_id", "format", "event_id", "error"]


def stage_batch(messages: DataFrame) -> DataFrame:
    """Deduplicated, decoded and validated messages, with their route."""
    return ops.validate_events(ops.decode_messages(ops.dedup_messages(messages)))


def write_outputs(spark: SparkSession, staged: DataFrame, outputs: IngestOutputs, batch_id: str, received_at) -> None:
    """The three idempotent writes of one batch: events, dead letters and republished messages."""
    valid = ops.valid_only(staged)
    events, letters = ops.event_rows(valid), ops.dead_letter_rows(staged, received_at)
    # Both tables must be able to take the batch before either is written.
    tables.check_append(spark, outputs.events, events.schema, ["day"])
    tables.check_append(spark, outputs.dead_letters, letters.schema, ["day"])
    tables.write_events(events, outputs.events, batch_id)
    tables.write_dead_letters(letters, outputs.dead_letters, batch_id)
    tables.write_messages(spark, ops.republish_messages(valid), outputs.republished, batch_id)


def result_rows(staged: DataFrame) -> DataFrame:
    """One row per kept message: message_id, format, decoded event id, first broken rule."""
    return staged.select(
        "message_id", "format", F.col("event.id").alias("event_id"), "error"
    )


def ingest_batch(
    spark: SparkSession,
    messages: DataFrame,
    outputs: IngestOutputs,
    batch_id: str,
    received_at: dt.datetime | None = None,
) -> DataFrame:
    """Run ingest over a batch of raw messages and return one row per kept message.

    Side effects: valid events appended to the event table (UTC event-day partitions), invalid messages
    to the dead-letter table (UTC receive-day partitions), valid events republished as binary messages.
    Re-running the same ``batch_id``, also on a later day, rewrites that batch's partitions and adds
    nothing; ``received_at`` defaults to the time of the first run."""
    received_at = received_at or recorded_time(spark, outputs.received_at(batch_id))
    staged_path = outputs.staged(batch_id)
    stage_batch(messages).write.mode("overwrite").parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    write_outputs(spark, staged, outputs, batch_id, received_at)
    return result_rows(staged)
