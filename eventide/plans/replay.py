"""Replaying dead letters: after a fix, letters that now validate become events after all."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import columns as C
from eventide.operators import ingest as ops
from eventide.plans.ingest import IngestOutputs
from eventide.sources import tables


def letters_as_messages(letters: DataFrame) -> DataFrame:
    """Dead letters as the messages they were, published when they were received. The last of a repeated
    header counts."""
    given = F.filter("message_attributes", lambda a: a["key"].isNotNull())
    return letters.select(
        "message_id",
        F.col("received_at").alias("publish_time"),
        F.map_from_entries(C.last_value_per_key(given)).alias("headers"),
        F.col("message_data").alias("data"),
    )


def replay_dead_letters(
    spark: SparkSession, letters: DataFrame, outputs: IngestOutputs, batch_id: str, archive: DataFrame | None = None
) -> DataFrame:
    """Validate letters under the current rules, append the recovered events to the event table and republish
    them, so that rollups count them. Returns each recovered event with its letter's message_id.

    Events whose id is in the event table (or in ``archive``, stored events kept elsewhere) are left out, so
    another replay adds nothing. Of letters with the same event id the first received counts. What a batch
    recovers is recorded before it is written: a replay that stopped halfway is finished by running it again."""
    recorded = f"{outputs.root}/replayed/batch={batch_id}"
    if not tables.path_exists(spark, f"{recorded}/_SUCCESS"):
        valid = ops.valid_only(ops.validate_events(ops.decode_messages(letters_as_messages(letters))))
        first = F.min_by(F.struct("message_id", "event"), F.struct("publish_time", "message_id"))
        recovered = valid.groupBy(F.col("event.id").alias("id")).agg(first.alias("_first"))
        if tables.path_exists(spark, outputs.events):
            recovered = recovered.join(tables.read_table(spark, outputs.events).select("id"), "id", "left_anti")
        if archive is not None:
            recovered = recovered.join(archive.select("id"), "id", "left_anti")
        recovered.select("_first.*").write.mode("overwrite").parquet(recorded)
    recovered = spark.read.parquet(recorded)
    tables.write_events(ops.event_rows(recovered), outputs.events, batch_id)
    tables.write_messages(spark, ops.republish_messages(recovered), outputs.republished, batch_id)
    return ops.event_rows(recovered, keep=["message_id"])
