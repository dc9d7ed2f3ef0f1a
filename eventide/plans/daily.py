"""The daily run: ingest the messages that arrived on one UTC day, then roll up what that ingest published.

Every event is stored and counted once, however often a day is run: a message whose key an earlier day kept
is dropped, the rollup reads only messages that no earlier run has rolled up, and a finished day is left alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import ingest as ops
from eventide.plans.ingest import IngestOutputs, ingest_batch
from eventide.plans.rollup import rollup_new_messages
from eventide.sources import tables


def run_day(
    spark: SparkSession, messages: DataFrame, rules: DataFrame, outputs: IngestOutputs, intervals_path: str, day: dt.date
) -> None:
    """Ingest the messages published on ``day`` (UTC) and add their partial rows to the interval store.

    Run the days in order. A run that failed is repeated under its day before the next one."""
    run_id = day.isoformat()
    finished = f"{outputs.root}/days/{run_id}"
    if tables.read_marker(spark, finished) is not None:
        return
    start = F.lit(run_id).cast("timestamp")
    arrived = messages.where((F.col("publish_time") >= start) & (F.col("publish_time") < start + F.expr("INTERVAL 1 DAY")))
    keys = f"{outputs.root}/kept_keys"
    if tables.path_exists(spark, keys):
        earlier = spark.read.parquet(keys).where(F.col("run") < run_id).select("_key")
        arrived = arrived.withColumn("_key", ops.dedup_key()).join(earlier, "_key", "left_anti").select(*messages.columns)
    ingest_batch(spark, arrived, outputs, run_id)
    kept = spark.read.parquet(outputs.staged(run_id))
    kept.select(ops.dedup_key().alias("_key")).write.mode("overwrite").parquet(f"{keys}/run={run_id}")
    rollup_new_messages(spark, outputs.republished, rules, intervals_path, run_id)
    tables.write_marker(spark, finished)
