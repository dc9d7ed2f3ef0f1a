"""Monitoring reports over the ingest outputs, the dead letters, the rollup rules and the interval store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions import columns as C
from eventide.operators import ingest as ops
from eventide.operators import rollup as R


def validation_error_counts(staged: DataFrame) -> DataFrame:
    """Rejected kept messages per UTC day of publish_time and exact error text."""
    return (
        staged.where(F.col("error").isNotNull())
        .groupBy(F.to_date("publish_time").alias("day"), "error")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def dead_letter_summary(dead_letters: DataFrame) -> DataFrame:
    """Per UTC day of receipt and reason: letters (repeated rows count), distinct message ids, and how
    many letters carry a parsed event (the rest had unparseable payloads)."""
    return dead_letters.groupBy(F.to_date("received_at").alias("day"), "error").agg(
        F.count(F.lit(1)).alias("letters"),
        F.countDistinct("message_id").alias("distinct_messages"),
        F.count("event").alias("parsed"),
    )


def late_arrivals(valid_events: DataFrame) -> DataFrame:
    """Valid events per UTC day of arrival and lateness class (arrival minus event time): 'ahead'
    (event time after arrival), under a minute, an hour, a day, or later. Late events are what give
    a minute several partial rows, so this shows how much of each day's data arrives late."""
    lateness = F.unix_micros("publish_time") - F.unix_micros("timestamp")
    minute = 60 * 1_000_000
    klass = (
        F.when(lateness < 0, "ahead")
        .when(lateness < minute, "under_1m")
        .when(lateness < 60 * minute, "under_1h")
        .when(lateness < 1440 * minute, "under_1d")
        .otherwise("over_1d")
    )
    return valid_events.groupBy(F.to_date("publish_time").alias("day"), klass.alias("lateness")).agg(
        F.count(F.lit(1)).alias("events"),
        (F.max(lateness) / 1_000_000).alias("max_lateness_seconds"),
    )


def series_freshness(partials: DataFrame) -> DataFrame:
    """Per series: minutes with data, partial rows, the last minute and last commit, and the longest
    delay between a minute and the commit of one of its partial rows."""
    delay = (F.unix_micros("insert_ts") - F.unix_micros("interval_ts")) / 1_000_000
    return partials.groupBy("name").agg(
        F.countDistinct("interval_ts").alias("minutes"),
        F.count(F.lit(1)).alias("partial_rows"),
        F.max("interval_ts").alias("last_minute"),
        F.max("insert_ts").alias("last_commit"),
        F.max(delay).alias("max_commit_delay_seconds"),
    )


def dead_letters_as_messages(dead_letters: DataFrame) -> DataFrame:
    """Stored dead letters back in message form (receive time as arrival), with their stored error."""
    return dead_letters.select(
        "message_id",
        F.col("received_at").alias("publish_time"),
        F.map_from_entries(C.last_value_per_key(F.col("message_attributes"))).alias("headers"),
        F.col("message_data").alias("data"),
        F.col("error").alias("stored_error"),
    )


def dead_letter_recheck(dead_letters: DataFrame) -> DataFrame:
    """Each distinct stored dead letter validated again under the current rules: its stored error, the
    payload format now decoded and the current error (null when it would now be accepted). Shows what
    a fix to the rules or the decoder would recover before any replay is run."""
    letters = dead_letters_as_messages(dead_letters).dropDuplicates(["message_id", "stored_error"])
    checked = ops.validate_events(ops.decode_messages(letters))
    return checked.select(
        "message_id", "stored_error", "format", F.col("event.id").alias("event_id"), F.col("error").alias("current_error")
    )


def rule_coverage(event_rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Per rollup rule, the distinct stored events of its type: all of them, those whose attribute holds
    a number, those whose attribute holds anything else or nothing, and those without the attribute. A
    repeated key takes its last element. Rules that match nothing show zeros."""
    rules = rules.select("event_type", "func", "attribute").distinct()
    per_type = rules.groupBy("event_type").agg(F.collect_set("attribute").alias("_names"))
    few = per_type.count() <= R.RULES_BROADCAST_LIMIT
    lookup = R.array_lookup("attributes")

    def outcome(name):
        value = lookup(name)
        found = F.when(value.isNull(), "missing").when(C.numeric_value(value).isNull(), "not_numeric").otherwise("used")
        return F.struct(name.alias("attribute"), found.alias("_outcome"))

    found = (
        event_rows.join(F.broadcast(per_type) if few else per_type, F.col("type") == F.col("event_type"))
        .select("event_type", "id", F.inline(F.transform("_names", outcome)))
        .groupBy("event_type", "attribute", "id")
        .agg(*[F.max(F.col("_outcome") == o).alias(o) for o in ("used", "not_numeric", "missing")])
        .groupBy("event_type", "attribute")
        .agg(F.count("*").alias("events"), *[F.count_if(o).alias(o) for o in ("used", "not_numeric", "missing")])
    )
    counts = [F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("events", "used", "not_numeric", "missing")]
    return rules.join(found, ["event_type", "attribute"], "left").select("event_type", "func", "attribute", *counts)


def audit_rollups(event_rows: DataFrame, rules: DataFrame, partials: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """The interval store against the event table, per series and UTC day: the value that the stored
    events give, the value stored, and whether it is 'missing', 'extra', 'different' or 'equal' (both NaN,
    or within ``tolerance`` of the larger one)."""
    measured = R.measurements(R.unique_events(event_rows), R.normalize_rollup_rules(rules), lookup=R.array_lookup("attributes"))

    def daily(rows: DataFrame, side: str) -> DataFrame:
        merged = R.merged_series(rows.withColumn("day", F.to_date("interval_ts")), ["name", "day"])
        return merged.withColumnRenamed("value", side)

    expected, stored = F.col("expected"), F.col("stored")
    finite = [~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))) for c in (expected, stored)]
    close = finite[0] & finite[1] & (F.abs(expected - stored) <= tolerance * F.greatest(F.abs(expected), F.abs(stored)))
    status = (
        F.when(stored.isNull(), "missing")
        .when(expected.isNull(), "extra")
        .when((expected == stored) | close, "equal")
        .otherwise("different")
    )
    both = daily(measured, "expected").join(daily(partials, "stored"), ["name", "day"], "full")
    return both.select("name", "day", "expected", "stored", status.alias("status"))
