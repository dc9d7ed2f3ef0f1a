"""Batches of series requests: check them and answer them all in one job.

A request names a series, a range (both ends inclusive), a zone, a granularity and an aggregate
function. All requests of a batch are answered in one job: the interval store is summed up per hour and
day once, and the requests look up the sums and single minutes that their ranges take.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions import calendar as cal
from eventide.functions import columns as C
from eventide.operators import series as S

# Largest request table broadcast to the interval scan; beyond it the join shuffles on the name.
REQUESTS_BROADCAST_LIMIT = 200_000
DEFAULT_MIN_AGE = dt.timedelta(hours=168)
READ_STALENESS = dt.timedelta(minutes=1)


def _interval(delta: dt.timedelta) -> Column:
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(delta.total_seconds()))


def validate_series_requests(spark: SparkSession, requests: DataFrame) -> DataFrame:
    """Fill in defaults (zone UTC, GRAN_MINUTE, AGG_NONE) and label each request with its first
    problem: 'bad range', 'bad zone', 'bad granularity' or 'bad function'; null when acceptable."""
    zone = F.when(F.col("time_zone").isNull() | (F.col("time_zone") == ""), F.lit("UTC")).otherwise(F.col("time_zone"))
    gran = F.coalesce(F.col("granularity"), F.lit(cal.DEFAULT_GRANULARITY))
    func = F.coalesce(F.col("aggregate_function"), F.lit(cal.DEFAULT_FUNCTION))
    checked = requests.withColumns({"time_zone": zone, "granularity": gran, "function": func})
    error = (
        F.when(~F.coalesce(F.col("start_ts") < F.col("end_ts"), F.lit(False)), F.lit("bad range"))
        .when(~cal.is_valid_zone(F.col("time_zone"), spark), F.lit("bad zone"))
        .when(~F.coalesce(F.col("granularity").isin(*cal.GRANULARITIES), F.lit(False)), F.lit("bad granularity"))
        .when(~F.coalesce(F.col("function").isin(*cal.AGG_FUNCTIONS), F.lit(False)), F.lit("bad function"))
    )
    return checked.withColumn("error", error)


def rejected_requests(checked: DataFrame) -> DataFrame:
    """The answers to requests that were not accepted: their error, without a bucket."""
    return checked.where(F.col("error").isNotNull()).select(
        "request_id", F.lit(None).cast("timestamp").alias("bucket_start"), F.lit(None).cast("double").alias("value"), "error"
    )


def cacheable_column(requested_at: Column, min_age: dt.timedelta = DEFAULT_MIN_AGE) -> Column:
    """True when caching is allowed and the range ended more than ``min_age`` before the request
    (both instants truncated to the millisecond)."""
    end_ms = F.date_trunc("millisecond", F.col("end_ts"))
    cutoff = F.date_trunc("millisecond", requested_at) - _interval(min_age)
    return F.coalesce(~F.col("no_cache") & (end_ms < cutoff), F.lit(False))


def cacheable_requests(accepted: DataFrame, min_age: dt.timedelta = DEFAULT_MIN_AGE, requested_at=None) -> DataFrame:
    """For accepted requests: may the answer come from stored settled results?"""
    at = F.col("requested_at") if requested_at is None else S._ts(requested_at)
    return accepted.withColumn("cacheable", cacheable_column(at, min_age))


def _in_batch_range(partials: DataFrame, requests: DataFrame) -> DataFrame:
    """Partial rows inside the overall range of a batch: day partitions and row groups outside every
    request are skipped."""
    # Collected as microseconds: a local Python time would be ambiguous when clocks change.
    lo, hi = requests.agg(F.unix_micros(F.min("start_ts")), F.unix_micros(F.max("end_ts"))).first()
    if lo is None or hi is None:
        return partials
    lo_c, hi_c = F.timestamp_micros(F.lit(lo)), F.timestamp_micros(F.lit(hi))
    if "day" in partials.columns:
        partials = partials.where(F.col("day").between(F.to_date(lo_c), F.to_date(hi_c)))
    return partials.where(F.col("interval_ts").between(lo_c, hi_c))


def _request_columns(requests: DataFrame) -> DataFrame:
    columns = ["start_ts", "end_ts", "time_zone", "granularity", "function"]
    if "read_timestamp" in requests.columns:
        columns.append("read_timestamp")
    return requests.select("request_id", F.col("name").alias("_name"), *columns)


def minute_versions(rows: DataFrame, *keys: str) -> DataFrame:
    """The merged value of each series minute after every commit to it: valid from ``insert_ts`` until before
    ``_next`` (null for the latest). ``_first`` is the minute's first commit."""
    minute = Window.partitionBy("name", *keys, "interval_ts")
    so_far = minute.orderBy("insert_ts")
    value, merge = F.col("value"), C.merge_function(F.col("name"))
    merged = F.when(merge == "min", F.min(value).over(so_far)).when(merge == "max", F.max(value).over(so_far)).otherwise(F.sum(value).over(so_far))
    return rows.select(
        "name", *keys, "interval_ts", "insert_ts",
        F.when(F.max(F.isnan(value)).over(so_far), F.lit(S.NAN)).otherwise(merged).alias("value"),
        F.lead("insert_ts").over(so_far).alias("_next"),
        F.first("insert_ts").over(so_far).alias("_first"),
    )


def _part(*columns: Column) -> Column:
    return F.struct("_sum", "_min", "_max", "_n", "_nan", "_from", "_to", *columns)


def request_parts(partials: DataFrame, requests: DataFrame, as_of: bool) -> DataFrame:
    """The sums, each within one bucket, that make up the answer to each request. Requests share them.

    Each series minute is merged once, and summed up per hour and local day of each requested zone. A request
    takes whole days where it can. A day that it takes only partly is replaced by its hours, and such an hour by
    its minutes, so an answer costs the same however many rows its range holds. Sums keep between which times
    their rows lie and, for requests ``as_of`` a read time, were committed: only sums with rows on both sides
    are divided."""
    few = requests.count() <= REQUESTS_BROADCAST_LIMIT
    hint = F.broadcast if few else lambda small: small
    names = requests.select(F.col("_name").alias("name")).distinct()
    rows = _in_batch_range(partials, requests).join(hint(names), "name", "left_semi")
    rows = rows.select("name", "interval_ts", "value", *["insert_ts"] * as_of, F.date_trunc("hour", "interval_ts").alias("_hour"))
    rows = rows.where(F.col("_hour").isNotNull()).repartition("name", "_hour")  # for the merge and the lookup of minutes
    minutes = minute_versions(rows, "_hour") if as_of else S.merged_minutes(rows, ["_hour"])

    committed = ["_first", "_last"] if as_of else []
    merge_commits = [F.min("_first").alias("_first"), F.max("_last").alias("_last")] if as_of else []
    latest = minutes.where(F.col("_next").isNull()).withColumnRenamed("insert_ts", "_last") if as_of else minutes
    zones = requests.select(F.col("_name").alias("name"), "time_zone").distinct()
    local = F.from_utc_timestamp("interval_ts", F.col("time_zone"))
    hours = (
        latest.join(hint(zones), "name")
        # The offset keeps a repeated local hour apart.
        .groupBy(
            "name", "time_zone", "_hour", F.date_trunc("hour", local).alias("_local"),
            (F.unix_seconds(local) - F.unix_seconds("interval_ts")).alias("_offset"),
        )
        .agg(*S._stats(), F.min("interval_ts").alias("_from"), F.max("interval_ts").alias("_to"), *merge_commits)
        .withColumn("_pday", F.to_date("_local")).drop("_hour", "_local", "_offset")
        .where(F.col("_pday").isNotNull()).repartition("name", "time_zone", "_pday")  # for the days and the lookup of hours
    )
    days = hours.groupBy("name", "time_zone", F.col("_pday").alias("_day")).agg(
        *S._combined_stats(), F.min("_from").alias("_from"), F.max("_to").alias("_to"), *merge_commits
    )

    part = F.col("_part")
    touched = (part["_from"] <= F.col("end_ts")) & (part["_to"] >= F.col("start_ts"))
    whole = (part["_from"] >= F.col("start_ts")) & (part["_to"] <= F.col("end_ts"))
    if as_of:
        touched = touched & (part["_first"] <= F.col("read_timestamp"))
        whole = whole & (part["_last"] <= F.col("read_timestamp"))
    divided, series = F.col("_divided"), F.col("name") == F.col("_name")
    finer = F.when(divided, F.col("_finer")).otherwise(part)

    parts = days.select("name", F.col("time_zone").alias("_zone"), "_day", _part(*committed).alias("_part")).join(
        hint(requests), series & (F.col("_zone") == F.col("time_zone")) & touched
    ).drop("name", "_zone")
    parts = parts.withColumn("_divided", ~whole | F.col("granularity").isin("GRAN_MINUTE", "GRAN_HOUR"))

    of_day = hours.select("name", F.col("time_zone").alias("_zone"), "_pday", _part(*committed).alias("_finer"))
    same_day = series & (F.col("_zone") == F.col("time_zone")) & (F.col("_pday") == F.col("_day"))
    parts = parts.join(of_day, same_day & divided, "left").withColumn("_part", finer).where(touched)
    parts = parts.drop("name", "_zone", "_day", "_pday", "_finer")
    parts = parts.withColumn("_divided", divided & (~whole | (F.col("granularity") == "GRAN_MINUTE")))
    parts = parts.withColumn("_hour", F.when(divided, F.date_trunc("hour", part["_from"])))

    value, at = F.col("value"), F.col("interval_ts")
    single = F.struct(
        value.alias("_sum"), value.alias("_min"), value.alias("_max"), F.lit(1).cast("long").alias("_n"), F.isnan(value).alias("_nan"),
        at.alias("_from"), at.alias("_to"), *([F.col("_first"), F.col("insert_ts").alias("_last")] if as_of else []),
    )
    of_hour = minutes.select("name", F.col("_hour").alias("_phour"), "interval_ts", *["insert_ts", "_next"] * as_of, single.alias("_finer"))
    inside = at.between(F.greatest("start_ts", part["_from"]), F.least("end_ts", part["_to"]))
    if as_of:
        read = F.col("read_timestamp")
        inside = inside & (F.col("insert_ts") <= read) & (F.col("_next").isNull() | (F.col("_next") > read))
    parts = parts.join(of_hour, series & (F.col("_phour") == F.col("_hour")) & divided & inside, "left")
    parts = parts.withColumn("_part", finer).where(part.isNotNull())
    return parts.select("request_id", F.col("_name").alias("name"), "time_zone", "granularity", "function", "_part.*")


def _answers(partials: DataFrame, requests: DataFrame, as_of: bool) -> DataFrame:
    bucket = cal.bucket_start(F.col("_from"), F.col("time_zone"), F.col("granularity"))
    return (
        request_parts(partials, requests, as_of).withColumn("bucket_start", bucket)
        .groupBy("request_id", "bucket_start", S.function_column(F.col("function")).alias("_func"))
        .agg(*S._combined_stats())
        .select("request_id", "bucket_start", S._pick(F.col("_func")).alias("value"))
    )


def answers_as_of(partials: DataFrame, accepted: DataFrame) -> DataFrame:
    """Bucket values of every accepted request over the rows committed by its own ``read_timestamp``."""
    requests = _request_columns(accepted)
    last = requests.agg(F.unix_micros(F.max("read_timestamp"))).first()[0]
    seen = partials.where(F.col("insert_ts") <= F.timestamp_micros(F.lit(last).cast("long")))
    return _answers(seen, requests, as_of=True)


def live_answers(partials: DataFrame, accepted: DataFrame) -> DataFrame:
    """Bucket values of every accepted request, computed from all partial rows."""
    return _answers(partials, _request_columns(accepted), as_of=False)


def answer_series_requests(spark: SparkSession, requests: DataFrame, partials: DataFrame) -> DataFrame:
    """Answer a batch of requests: rejected ones give one row with their error, accepted ones their
    bucket values (no rows when the series has no data in range). Every partial row counts."""
    checked = validate_series_requests(spark, requests)
    accepted = checked.where(F.col("error").isNull())
    answers = live_answers(partials, accepted).select(
        "request_id", "bucket_start", "value", F.lit(None).cast("string").alias("error")
    )
    return answers.unionByName(rejected_requests(checked))


def serve_requests(spark: SparkSession, requests: DataFrame, partials: DataFrame) -> DataFrame:
    """Each accepted request's answer as it was when the request was made: buckets packed into two aligned
    arrays (empty when the series has no data) and the read time, one minute before the request. Partial
    rows committed after the read time don't count."""
    checked = validate_series_requests(spark, requests)
    accepted = checked.where(F.col("error").isNull()).withColumn(
        "read_timestamp", F.col("requested_at") - _interval(READ_STALENESS)
    )
    packed = S.pack_intervals(answers_as_of(partials, accepted), "request_id")
    return accepted.select("request_id", "read_timestamp").join(packed, "request_id", "left").select(
        "request_id",
        F.coalesce("timestamps", F.array().cast("array<bigint>")).alias("timestamps"),
        F.coalesce("values", F.array().cast("array<double>")).alias("values"),
        "read_timestamp",
    )
