"""Stored bucket values of settled ranges: kept up to date once a day, and used to answer requests.

A bucket is settled when the next one started a minimum age ago. The store is append-only: each run adds the
values of buckets that have settled since the run before or that got new partial rows, and readers take a
bucket's latest value. Buckets of a day or longer are put together from sums per series and local day, which
the store holds too, so that a late row costs reading its own day again and not its month.
"""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import calendar as cal
from eventide.functions import columns as C
from eventide.operators import requests as Q
from eventide.operators import series as S
from eventide.session import checkpoint_root
from eventide.sources import tables

#: How long after its last run a store may be used.
LIFETIME = dt.timedelta(days=1)

STATS = ["_sum", "_min", "_max", "_n", "_nan"]
DAYS = "name string, _sum double, _min double, _max double, _n bigint, _nan boolean, day date, time_zone string, month date, run bigint"
# One row holds a bucket's stats, from which every function's value follows; ``value`` is by the series' own function.
BUCKETS = (
    "name string, bucket_start timestamp, value double, _sum double, _min double, _max double, _n bigint, _nan boolean, "
    "time_zone string, granularity string, run bigint"
)
LAYOUT = 2


@dataclass(frozen=True)
class Settled:
    """What a store holds: all buckets settled by ``settled``, from the partial rows committed by ``read``
    (both in microseconds), for these zones, granularities and functions. ``first`` is the run that built it."""

    first: int
    read: int
    settled: int
    zones: list[str]
    granularities: list[str]
    functions: list[str]
    layout: int = 1  # stores of the first layout don't say


def _micros(at: dt.datetime) -> int:
    return round((at - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) / dt.timedelta(microseconds=1))


def settled_state(spark: SparkSession, path: str) -> Settled | None:
    """The state after the last finished run; null before the first."""
    stated = tables.read_marker(spark, f"{path}/_state")
    state = Settled(**json.loads(stated)) if stated else None
    if state and state.layout != LAYOUT:
        raise ValueError(f"{path} was written by an older release; build the store anew in another folder")
    return state


def _runs(spark: SparkSession, path: str, table: str, schema: str, state: Settled) -> DataFrame:
    """Rows that the runs up to ``state`` added to a table of the store."""
    if not tables.path_exists(spark, f"{path}/{table}"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/{table}").where(F.col("run").between(state.first, state.read))


def _latest(rows: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Of rows with equal keys, the values that the latest run gave."""
    last = F.max_by(F.struct(*values), "run").alias("_last")
    return rows.groupBy(*keys).agg(last).select(*keys, *[F.col(f"_last.{v}").alias(v) for v in values])


def _append(rows: DataFrame, path: str, run: int, partition_by: list[str]) -> None:
    (
        rows.withColumn("run", F.lit(run))
        .repartitionByRange(*partition_by, "name").sortWithinPartitions(*partition_by, "name")
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, "run").parquet(path)
    )


def _zoned(rows: DataFrame, zones: list[str]) -> DataFrame:
    """Each row once for each zone, with its local ``day``."""
    local = [F.struct(F.lit(z).alias("time_zone"), F.to_date(F.from_utc_timestamp("interval_ts", z)).alias("day")) for z in zones]
    return rows.select("*", F.inline(F.array(*local)))


def _touched_days(committed: DataFrame, before: Settled, state: Settled, fine: bool) -> DataFrame:
    """Series, zone and local day of what the run must compute anew: days with rows committed since the last
    run and, for buckets shorter than a day, days that have settled since."""
    new = F.col("insert_ts") > F.timestamp_micros(F.lit(before.read))
    if fine:
        a_day = 86_400_000_000
        new = new | F.col("interval_ts").between(
            F.timestamp_micros(F.lit(before.settled - a_day)), F.timestamp_micros(F.lit(state.settled))
        )
    return _zoned(committed.where(new).select("name", "interval_ts").distinct(), state.zones).select("name", "time_zone", "day").distinct()


def _rows_of_days(committed: DataFrame, touched: DataFrame) -> DataFrame:
    """The partial rows of the touched series from a day before to a day after each touched day, which no
    zone's day exceeds."""
    around = F.explode(F.sequence(F.date_sub("day", 1), F.date_add("day", 1)))
    wanted = touched.select("name", around.alias("_day")).distinct()
    if "day" in committed.columns:
        days = [r["_day"] for r in wanted.select("_day").distinct().collect()]  # at most one per calendar day
        committed = committed.where(F.col("day").isin(days))
    return committed.withColumn("_day", F.to_date("interval_ts")).join(wanted, ["name", "_day"], "left_semi")


def update_settled(
    spark: SparkSession,
    partials: DataFrame,
    path: str,
    now: dt.datetime,
    min_age: dt.timedelta = Q.DEFAULT_MIN_AGE,
    zones=("UTC", "America/Denver"),
    granularities=("GRAN_DAY", "GRAN_WEEK", "GRAN_MONTH"),
    functions=("AGG_NONE", "AGG_AVG"),
    rebuild: bool = False,
) -> Settled:
    """Bring the store at ``path`` up to ``now``: it then holds the value of every bucket whose next bucket
    started ``min_age`` ago or earlier, from the partial rows committed one minute before ``now``.

    A run reads the partial rows of the series and days that got new rows since the last one. The first run,
    one with other zones, granularities or functions, and one with ``rebuild`` read everything. Rebuild after
    rows were removed from the interval store. A run that failed is simply repeated."""
    for zone in zones:
        cal.check_query(None, None, zone, "GRAN_DAY")
    path = path.rstrip("/")
    read = _micros(now - Q.READ_STALENESS)
    before = settled_state(spark, path)
    kinds = (list(zones), list(granularities), list(functions))
    if rebuild or before and (before.zones, before.granularities, before.functions) != kinds:
        before = None
    if before and before.read >= read:
        return before
    state = Settled(before.first if before else read, read, _micros(now - min_age), *kinds, LAYOUT)
    fine = [g for g in granularities if g in ("GRAN_MINUTE", "GRAN_HOUR")]
    coarse = [g for g in granularities if g not in fine]
    cutoff = F.timestamp_micros(F.lit(state.settled))
    committed = partials.where(F.col("insert_ts") <= F.timestamp_micros(F.lit(read)))

    touched = None
    if before:
        _touched_days(committed, before, state, bool(fine)).write.mode("overwrite").parquet(f"{path}/touched/run={read}")
        touched = spark.read.parquet(f"{path}/touched/run={read}")
        committed = _rows_of_days(committed, touched)
    minutes = _zoned(S.merged_minutes(committed.select("name", "interval_ts", "value")), state.zones)
    if touched is not None:
        minutes = minutes.join(touched, ["name", "time_zone", "day"], "left_semi")

    if fine:
        stats = S.granularity_stats(minutes, ["name", "time_zone"], "time_zone", fine)
        following = cal.next_bucket_start(F.col("bucket_start"), F.col("time_zone"), F.col("granularity"), fine)
        # Most buckets are long over; only near the limit do the clocks matter.
        over = (F.col("bucket_start") <= cutoff - F.expr("INTERVAL 3 HOURS")) | (following <= cutoff)
        _append_buckets(stats.where(over), path, state)
    if coarse:
        days = minutes.groupBy("name", "time_zone", "day").agg(*S._stats()).withColumn("month", F.trunc("day", "month"))
        _append(days, f"{path}/days", read, ["time_zone", "month"])
        _append_buckets(_coarse_stats(spark, path, before, state, touched, coarse), path, state)
    tables.write_marker(spark, f"{path}/_state", json.dumps(asdict(state)))
    return state


def _append_buckets(stats: DataFrame, path: str, state: Settled) -> None:
    """Add buckets to the store."""
    own = S._pick(C.merge_function(F.col("name"))).alias("value")
    buckets = stats.select("name", "bucket_start", own, *STATS, "time_zone", "granularity")
    _append(buckets, f"{path}/buckets", state.read, ["time_zone", "granularity"])


def _coarse_stats(
    spark: SparkSession, path: str, before: Settled | None, state: Settled, touched: DataFrame | None, coarse: list[str]
) -> DataFrame:
    """Stats of the settled buckets of a day or longer that are new or changed, from the stored days."""
    starts = F.inline(F.array(*[
        F.struct(F.lit(g).alias("granularity"), cal._start_date(F.col("day"), g).alias("_start")) for g in coarse
    ]))
    days = _runs(spark, path, "days", DAYS, state)
    zone = F.col("time_zone")
    following = cal.next_bucket_start(cal._midnight(F.col("_start"), zone), zone, F.col("granularity"), coarse)
    next_date = cal._date_case(F.col("granularity"), coarse, lambda g: cal._next_date(F.col("_start"), g))

    def over(micros: int) -> Column:
        """Has the next bucket started by then? Clocks are looked up only for the days around it."""
        at = F.timestamp_micros(F.lit(micros))
        return (next_date < F.date_sub(F.to_date(at), 1)) | ((next_date <= F.date_add(F.to_date(at), 2)) & (following <= at))

    if before is None:  # the store holds each day once
        chosen = days.select("name", "time_zone", *STATS, starts).where(over(state.settled))
    else:
        changed = touched.select("name", "time_zone", starts).distinct().withColumn("_changed", F.lit(True))
        # No bucket that matters begins before the earliest changed one or, for those settled since, before
        # the one that holds the last run's limit.
        limit = F.to_date(F.timestamp_micros(F.lit(before.settled)))
        edge = spark.range(1).select(F.explode(F.sequence(F.date_sub(limit, 1), limit)).alias("day")).select(starts)
        first = changed.select("_start").unionByName(edge.select("_start")).agg(F.min("_start")).first()[0]
        parts = _latest(days.where((F.col("day") >= F.lit(first)) & (F.col("month") >= F.trunc(F.lit(first), "month"))), ["name", "time_zone", "day"], STATS)
        parts = parts.select("name", "time_zone", *STATS, starts)
        parts = parts.join(changed, ["name", "time_zone", "granularity", "_start"], "left")
        chosen = parts.where(over(state.settled) & (~over(before.settled) | F.col("_changed")))
    return (
        chosen.groupBy("name", "time_zone", "granularity", "_start").agg(*S._combined_stats())
        .withColumn("bucket_start", cal._midnight(F.col("_start"), zone)).drop("_start")
    )


def read_settled(spark: SparkSession, path: str) -> DataFrame:
    """All settled buckets of a store, with the read time of its last run."""
    state = settled_state(spark, path.rstrip("/"))
    if state is None:
        raise ValueError(f"{path} holds no settled buckets yet")
    rows = _runs(spark, path.rstrip("/"), "buckets", BUCKETS, state)
    latest = _latest(rows, ["name", "time_zone", "granularity", "bucket_start"], STATS)
    return latest.withColumn("function", F.explode(F.array(*map(F.lit, state.functions)))).select(
        "name", "time_zone", "granularity", "function", "bucket_start", S._pick(S.function_column(F.col("function"))).alias("value"),
        F.timestamp_micros(F.lit(state.read)).alias("read_timestamp"),
    )


def split_requests(accepted: DataFrame, state: Settled, requested_at: Column) -> DataFrame:
    """Add ``stored_from`` and ``stored_to`` to requests, which have ``cacheable``: the buckets that begin at or
    after the first and before the second lie wholly in the range and are in the store. Null where none are.

    The requests are checkpointed twice, since the calendar rules would otherwise be spelled out once inside the
    other, in every step that uses the result."""
    checkpoint_root(accepted.sparkSession)
    zone, granularity = F.col("time_zone"), F.col("granularity")
    held = (
        F.col("cacheable") & zone.isin(state.zones) & granularity.isin(state.granularities) & F.col("function").isin(state.functions)
        & (F.timestamp_micros(F.lit(state.read)) >= requested_at - Q._interval(LIFETIME))
    )
    # The range includes its end, so a bucket is whole if the next begins a microsecond later at the latest.
    limit = F.least(F.col("end_ts") + F.expr("INTERVAL 1 MICROSECOND"), F.timestamp_micros(F.lit(state.settled)))
    split = accepted.withColumns({
        "_held": held, "_first": cal.bucket_start(F.col("start_ts"), zone, granularity), "stored_to": cal.bucket_start(limit, zone, granularity)
    }).checkpoint()
    first = F.when(F.col("_first") == F.col("start_ts"), F.col("_first")).otherwise(cal.next_bucket_start("_first", zone, granularity))
    split = split.withColumn("stored_from", F.when(F.col("_held"), first)).drop("_held", "_first").checkpoint()
    useful = F.col("stored_from") < F.col("stored_to")
    return split.withColumns({c: F.when(useful, F.col(c)) for c in ("stored_from", "stored_to")})


def uncovered(split: DataFrame) -> DataFrame:
    """The parts of each request's range that the store doesn't cover, as requests: the whole range, what lies
    before the stored buckets, and what lies after them."""
    tick = F.expr("INTERVAL 1 MICROSECOND")
    piece = lambda start, end: F.struct(start.alias("_start"), end.alias("_end"))
    pieces = F.when(F.col("stored_from").isNull(), F.array(piece(F.col("start_ts"), F.col("end_ts")))).otherwise(
        F.array(piece(F.col("start_ts"), F.col("stored_from") - tick), piece(F.col("stored_to"), F.col("end_ts")))
    )
    kept = split.withColumn("_piece", F.explode(pieces))
    kept = kept.withColumns({"start_ts": F.col("_piece._start"), "end_ts": F.col("_piece._end")}).drop("_piece", "stored_from", "stored_to")
    return kept.where(F.col("start_ts") <= F.col("end_ts"))


def answers_with_settled(
    spark: SparkSession, requests: DataFrame, partials: DataFrame, path: str, requested_at=None,
    min_age: dt.timedelta = Q.DEFAULT_MIN_AGE,
) -> DataFrame:
    """The rows of ``answer_series_requests``, with stored buckets where a request allows them.

    Only the ends of a range that no stored bucket covers are computed from the partial rows. If there are none
    in the whole batch, the partial rows aren't read at all."""
    path = path.rstrip("/")
    state = settled_state(spark, path)
    if state is None:
        return Q.answer_series_requests(spark, requests, partials)
    at = F.col("requested_at") if requested_at is None else S._ts(requested_at)
    checked = Q.validate_series_requests(spark, requests)
    accepted = Q.cacheable_requests(checked.where(F.col("error").isNull()), min_age, requested_at=at)
    split = split_requests(accepted, state, at)

    wanted = split.where(F.col("stored_from").isNotNull()).select(
        "request_id", "name", "time_zone", "granularity", "function", "stored_from", "stored_to"
    )
    stored = _runs(spark, path, "buckets", BUCKETS, state)
    inside = (F.col("bucket_start") >= F.col("stored_from")) & (F.col("bucket_start") < F.col("stored_to"))
    few = wanted.count() <= Q.REQUESTS_BROADCAST_LIMIT
    hits = stored.join(F.broadcast(wanted) if few else wanted, ["name", "time_zone", "granularity"]).where(inside)
    answers = _latest(hits, ["request_id", "name", "function", "bucket_start"], STATS).select(
        "request_id", "bucket_start", S._pick(S.function_column(F.col("function"))).alias("value")
    )
    rest = uncovered(split)
    if not rest.isEmpty():
        answers = answers.unionByName(Q.live_answers(partials, rest))
    no_error = F.lit(None).cast("string").alias("error")
    return answers.select("request_id", "bucket_start", "value", no_error).unionByName(Q.rejected_requests(checked))
