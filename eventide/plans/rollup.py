"""The rollup job as a batch: validated messages -> per-minute partial rows in the interval store.

Input is the republished topic of the ingest job (binary events that already passed validation).
Copies with the same 'event.id' header count once. Each (series, event minute, one-minute arrival
window) becomes one partial row appended to the store; readers merge a minute's partials with the
series' function, so events of any lateness simply add rows for their own minute.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession

from eventide.operators import rollup as R
from eventide.schemas import INTERVAL, MESSAGE
from eventide.sources import tables


def partial_rows(events: DataFrame, rules: DataFrame, arrival: str = "publish_time",
                 lookup=None) -> DataFrame:
    """Partial rows (name, interval_ts, arrival_minute, value) of a set of events."""
    meas = R.measurements(events, rules, lookup=lookup, keep=[arrival])
    return R.arrival_windows(meas, arrival)


def merged_batch(partials: DataFrame) -> DataFrame:
    """One row per (name, interval_ts) with the partials merged by the series' function."""
    return R.merged_series(partials)


def rollup_batch(
    spark: SparkSession, messages: DataFrame, rules: DataFrame, intervals_path: str, batch_id: str
) -> DataFrame:
    """Roll republished messages up and append the partial rows to the interval store.

    Returns the merged rows of this batch. Re-running a finished ``batch_id`` rewrites only that
    batch's partitions, so it adds no rows, also after the store was compacted."""
    partials = _message_partials(messages, rules)
    tables.write_intervals(partials, intervals_path, batch_id)
    return _batch_result(spark, intervals_path, batch_id, partials)


def _message_partials(messages: DataFrame, rules: DataFrame) -> DataFrame:
    return partial_rows(tables.read_events(messages), R.normalize_rollup_rules(rules))


def _batch_result(spark: SparkSession, intervals_path: str, batch_id: str, partials: DataFrame) -> DataFrame:
    """A written batch's merged rows: read back, or computed again once others' rows are merged with them."""
    if tables.rewritten_days(spark, intervals_path, batch_id):
        return merged_batch(partials)
    return merged_batch(tables.read_batch(spark, intervals_path, batch_id, INTERVAL))


def rollup_new_messages(spark: SparkSession, topic: str, rules: DataFrame, intervals_path: str, run_id: str) -> DataFrame:
    """Roll up the finished message batches of a folder topic that no earlier run has taken, and return the
    merged rows of this run. A batch that is still being published is left to a later run.

    Which batches a run takes is recorded beside the store before it writes. A run that failed is repeated
    under its ``run_id`` and takes the same ones; a finished run adds nothing."""
    record = f"{intervals_path.rstrip('/')}_runs"
    taken_by_run, finished = f"{record}/run={run_id}/batches", f"{record}/run={run_id}/_finished"
    mine = tables.read_marker(spark, taken_by_run)
    if mine is None:
        new = spark.createDataFrame([(b,) for b in tables.published_batches(spark, topic)], "value string")
        if tables.path_exists(spark, record):
            new = new.join(spark.read.text(f"{record}/run=*/batches"), "value", "left_anti")
        mine = "\n".join(sorted(r["value"] for r in new.collect()))
        tables.write_marker(spark, taken_by_run, mine)
    folders = [f"{topic.rstrip('/')}/batch={b}" for b in mine.split("\n") if b]
    if not folders:
        tables.write_marker(spark, finished)
        return merged_batch(spark.createDataFrame([], INTERVAL))
    messages = spark.read.schema(MESSAGE).parquet(*folders)
    if tables.read_marker(spark, finished) is not None:
        return _batch_result(spark, intervals_path, run_id, _message_partials(messages, rules))
    merged = rollup_batch(spark, messages, rules, intervals_path, run_id)
    tables.write_marker(spark, finished)
    return merged


def backfill_rollups_from_table(
    spark: SparkSession,
    event_rows: DataFrame,
    rules: DataFrame,
    start,
    end,
    intervals_path: str | None = None,
    batch_id: str | None = None,
    series: Column | None = None,
) -> DataFrame:
    """Recompute per-minute rollups for a time range from the stored event table (e.g. after a rule
    was added) without replaying the bus. Rows sharing an id count once. Both bounds are required and
    inclusive; on a day-partitioned table only the partitions in range are read. When a store path is
    given the results are appended to it as partial rows of ``batch_id``. A store that already holds some of
    the series would count them twice: ``series``, a condition on ``name``, says which ones to compute, for
    example those of a new rule."""
    normalized = R.normalize_rollup_rules(rules)
    scanned = tables.scan_table(event_rows, "timestamp", start, end)
    meas = R.measurements(R.unique_events(scanned), normalized, lookup=R.array_lookup("attributes"))
    if series is not None:
        meas = meas.where(series)
    merged = R.merged_series(meas)
    if intervals_path is None:
        return merged
    batch_id = batch_id or f"backfill-{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}"
    tables.write_intervals(merged, intervals_path, batch_id)
    return merged_batch(tables.read_batch(spark, intervals_path, batch_id, INTERVAL))
