"""Series queries over the interval store: select, merge, bucket in a time zone, list and pack.

A series is only a name; the name's suffix gives its merge function ('.min' -> min, '.max' -> max,
anything else -> sum). Readers merge a minute's partial rows with that function, so late partials only
ever add rows. Bucketing uses ``eventide.functions.calendar``. Everything here is built-in Spark SQL:
filters on the raw ``interval_ts`` (and the ``day`` partition column when present) reach the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions import calendar as cal
from eventide.functions import columns as C

NAN = float("nan")


def _ts(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime) and value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value).cast("timestamp")


def _py_ts(value):
    if isinstance(value, str):
        return dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    return value


def select_series(partials: DataFrame, name: str | None, start, end, end_inclusive: bool = True) -> DataFrame:
    """Partial rows of one series (exact name; None keeps all) with start <= interval_ts <= end.

    When the store is partitioned by ``day`` the same range prunes day partitions."""
    lo, hi = _ts(start), _ts(end)
    out = partials
    if name is not None:
        out = out.where(F.col("name") == F.lit(name))
    if "day" in partials.columns:
        out = out.where(F.col("day").between(F.to_date(lo), F.to_date(hi)))
    upper = F.col("interval_ts") <= hi if end_inclusive else F.col("interval_ts") < hi
    return out.where((F.col("interval_ts") >= lo) & upper)


# Merging ------------------------------------------------------------------------------------------


def _stats(value: str = "value") -> list[Column]:
    v = F.col(value)
    return [
        F.sum(v).alias("_sum"),
        F.min(v).alias("_min"),
        F.max(v).alias("_max"),
        F.count(v).alias("_n"),
        F.max(F.isnan(v)).alias("_nan"),
    ]


def _pick(func: Column) -> Column:
    """The value of one function from the group's stats; any NaN in the group gives NaN."""
    nan = F.lit(NAN)
    return (
        F.when(F.col("_nan"), nan)
        .when(func == "min", F.col("_min"))
        .when(func == "max", F.col("_max"))
        .when(func == "avg", F.col("_sum") / F.col("_n"))
        .otherwise(F.col("_sum"))
    )


def merge_partials(partials: DataFrame) -> DataFrame:
    """One row per (name, interval_ts as stored): the partials merged with the name's function, and
    the number of partial rows merged."""
    return (
        partials.groupBy("name", "interval_ts")
        .agg(*_stats())
        .select("name", "interval_ts", _pick(C.merge_function(F.col("name"))).alias("value"), F.col("_n").alias("partials"))
    )


def merged_minutes(partials: DataFrame, keys: list[str] | None = None, *more: Column) -> DataFrame:
    """Partials merged per (keys..., name, interval_ts) with the name's own function, and ``more`` aggregates."""
    keys = keys or []
    merged = partials.groupBy(*keys, "name", "interval_ts").agg(*_stats(), *more)
    return merged.withColumn("value", _pick(C.merge_function(F.col("name")))).drop("_sum", "_min", "_max", "_n", "_nan")


def function_column(function) -> Column:
    """The aggregate to apply per bucket: AGG_NONE (or null) -> the series' own merge function."""
    f = F.lit(function) if isinstance(function, str) or function is None else function
    own = C.merge_function(F.col("name"))
    return (
        F.when(f.isNull() | (f == "AGG_NONE"), own)
        .when(f == "AGG_SUM", F.lit("sum"))
        .when(f == "AGG_MAX", F.lit("max"))
        .when(f == "AGG_MIN", F.lit("min"))
        .when(f == "AGG_AVG", F.lit("avg"))
    )


def bucket_values(merged: DataFrame, keys: list[str], bucket: Column, func: Column) -> DataFrame:
    """Aggregate merged minutes per (keys..., bucket_start) with ``func`` (sum, min, max or avg)."""
    # The function is constant within a group; as a grouping key it keeps the aggregation buffers
    # fixed-width, so Spark uses a hash aggregate.
    return (
        merged.withColumn("bucket_start", bucket)
        .groupBy(*keys, "bucket_start", func.alias("_func"))
        .agg(*_stats())
        .select(*keys, "bucket_start", _pick(F.col("_func")).alias("value"))
    )


def _combined_stats() -> list[Column]:
    """Merge already aggregated stats (sum of sums, min of mins, ..., any NaN)."""
    return [
        F.sum("_sum").alias("_sum"),
        F.min("_min").alias("_min"),
        F.max("_max").alias("_max"),
        F.sum("_n").alias("_n"),
        F.max("_nan").alias("_nan"),
    ]


def granularity_stats(merged: DataFrame, keys: list[str], zone, granularities=cal.GRANULARITIES) -> DataFrame:
    """Bucket stats of merged minutes at several granularities in one pass.

    ``zone`` is a zone id or the name of one of ``keys``. Minute and hour buckets are taken from the
    minutes; day and coarser buckets are unions of local days, so the minutes are first reduced to one
    row per local day and the coarser buckets are combined from those few rows. Each minute is
    converted to local time once, whatever the number of granularities.
    Output: keys..., granularity, bucket_start, _sum, _min, _max, _n, _nan."""
    zone_c = F.col(zone) if zone in keys else F.lit(zone)
    fine = [g for g in granularities if g in ("GRAN_MINUTE", "GRAN_HOUR")]
    coarse = [g for g in granularities if g not in fine]
    base = merged.select(*keys, "interval_ts", "value", F.from_utc_timestamp("interval_ts", zone_c).alias("_local"))
    stat_cols = ["_sum", "_min", "_max", "_n", "_nan"]
    parts = []
    if fine:
        items = F.array(*[
            F.struct(
                F.lit(g).alias("granularity"),
                (F.date_trunc("minute", "interval_ts") if g == "GRAN_MINUTE"
                 else cal._hour_start(F.col("interval_ts"), F.col("_local"), zone_c)).alias("bucket_start"),
            )
            for g in fine
        ])
        parts.append(
            base.select(*keys, "value", F.inline(items))
            .groupBy(*keys, "granularity", "bucket_start")
            .agg(*_stats())
        )
    if coarse:
        days = base.groupBy(*keys, F.to_date("_local").alias("_day")).agg(*_stats())
        items = F.array(*[
            F.struct(F.lit(g).alias("granularity"), cal._start_date(F.col("_day"), g).alias("_start")) for g in coarse
        ])
        combined = (
            days.select(*keys, *stat_cols, F.inline(items))
            .groupBy(*keys, "granularity", "_start")
            .agg(*_combined_stats())
        )
        parts.append(combined.select(*keys, "granularity", cal._midnight(F.col("_start"), zone_c).alias("bucket_start"), *stat_cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def interval_values(
    partials: DataFrame,
    name: str = "page_view.count",
    start="2023-10-01T00:00:00Z",
    end="2024-03-31T23:59:00Z",
    zone: str = "America/Denver",
    granularity: str = "GRAN_DAY",
    end_inclusive: bool = True,
) -> DataFrame:
    """Bucket one series in a zone at a granularity with the series' own merge function, directly on
    the partial rows (one aggregation level): sum of sums, min of mins, max of maxes."""
    cal.check_query(_py_ts(start), _py_ts(end), zone, granularity)
    rows = select_series(partials, name, start, end, end_inclusive)
    func = C.merge_function(F.col("name"))
    return bucket_values(rows, ["name"], cal.bucket_start(F.col("interval_ts"), zone, granularity), func)


def interval_values_reaggregated(
    partials: DataFrame,
    name: str = "page_view.count",
    start="2023-10-01T00:00:00Z",
    end="2024-03-31T23:59:00Z",
    zone: str = "Europe/Berlin",
    granularity: str = "GRAN_DAY",
    function: str = "AGG_MAX",
    end_inclusive: bool = True,
) -> DataFrame:
    """Apply ``function`` to a series' merged minutes in each bucket (e.g. the peak events per minute
    of each day). avg is over the minutes with data. AGG_NONE or the series' own function collapses
    to ``interval_values``, which needs one aggregation instead of two."""
    cal.check_query(_py_ts(start), _py_ts(end), zone, granularity, function)
    own = "AGG_MIN" if name.endswith(".min") else "AGG_MAX" if name.endswith(".max") else "AGG_SUM"
    if function in ("AGG_NONE", own):
        return interval_values(partials, name, start, end, zone, granularity, end_inclusive)
    merged = merged_minutes(select_series(partials, name, start, end, end_inclusive))
    return bucket_values(
        merged, ["name"], cal.bucket_start(F.col("interval_ts"), zone, granularity), function_column(function)
    )


def list_series(partials: DataFrame, prefix: str = "") -> DataFrame:
    """Distinct series names starting with ``prefix`` (code point by code point; '' matches all), each
    with the merge function its name implies."""
    names = partials.select("name")
    if prefix:
        names = names.where(F.col("name").startswith(F.lit(prefix)))
    return names.distinct().select("name", C.merge_function(F.col("name")).alias("merge_function"))


def list_catalogue(catalogue: DataFrame) -> DataFrame:
    """Series of a store's catalogue (``sources.tables.series_catalogue``) with the merge function of each."""
    return catalogue.select("name", C.merge_function(F.col("name")).alias("merge_function"), "first_commit", "read_timestamp")


def localize_intervals(values: DataFrame, zone: str) -> DataFrame:
    """Buckets ordered by time with the local wall-clock start and the UTC offset in effect, which
    tells a repeated local hour apart."""
    local = F.from_utc_timestamp(F.col("bucket_start"), zone)
    return values.select(
        "name",
        "bucket_start",
        local.cast("timestamp_ntz").alias("local_start"),
        (F.unix_seconds(local) - F.unix_seconds(F.col("bucket_start"))).cast("int").alias("utc_offset_seconds"),
        "value",
    ).orderBy("bucket_start")


def pack_intervals(values: DataFrame, key: str = "name") -> DataFrame:
    """Per series (or other ``key``), its buckets as two aligned, time-ordered arrays: epoch seconds and
    values. The arrays hold one entry per calendar bucket with data, so the range bounds their size."""
    packed = values.groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct(F.unix_seconds("bucket_start").alias("t"), F.col("value").alias("v")))).alias("_p")
    )
    return packed.select(
        key,
        F.transform("_p", lambda x: x["t"]).alias("timestamps"),
        F.transform("_p", lambda x: x["v"]).alias("values"),
    )


# Largest (zone, local day) table broadcast when bucketing instants; it is bounded by the number of
# calendar days the data spans times the number of zones.
DAYS_BROADCAST_LIMIT = 1_000_000


def calendar_buckets(partials: DataFrame, zones: list[str], granularities=cal.GRANULARITIES) -> DataFrame:
    """For each distinct interval_ts, zone and granularity, the start of the bucket holding it.

    Minute and hour buckets are computed per instant. Day and coarser buckets depend only on the zone
    and the local date, so they are computed once per distinct (zone, local date) and joined back."""
    for z in zones:
        cal.check_query(None, None, z, "GRAN_DAY")
    fine = [g for g in granularities if g in ("GRAN_MINUTE", "GRAN_HOUR")]
    coarse = [g for g in granularities if g not in fine]
    instants = partials.select("interval_ts").distinct()
    per_zone = instants.select("interval_ts", F.explode(F.array(*[F.lit(z) for z in zones])).alias("time_zone"))
    per_zone = per_zone.withColumn("_local", F.from_utc_timestamp("interval_ts", F.col("time_zone")))
    parts = []
    if fine:
        items = F.array(*[
            F.struct(
                F.lit(g).alias("granularity"),
                (F.date_trunc("minute", "interval_ts") if g == "GRAN_MINUTE"
                 else cal._hour_start(F.col("interval_ts"), F.col("_local"), F.col("time_zone"))).alias("bucket_start"),
            )
            for g in fine
        ])
        parts.append(per_zone.select("interval_ts", "time_zone", F.inline(items)))
    if coarse:
        with_day = per_zone.withColumn("_day", F.to_date("_local"))
        days = with_day.select("time_zone", "_day").distinct()
        items = F.array(*[
            F.struct(
                F.lit(g).alias("granularity"),
                cal._midnight(cal._start_date(F.col("_day"), g), F.col("time_zone")).alias("bucket_start"),
            )
            for g in coarse
        ])
        starts = days.select("time_zone", "_day", F.inline(items))
        right = F.broadcast(starts) if days.count() * len(coarse) <= DAYS_BROADCAST_LIMIT else starts
        parts.append(with_day.join(right, ["time_zone", "_day"]).select("interval_ts", "time_zone", "granularity", "bucket_start"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def daily_peak_minute(partials: DataFrame) -> DataFrame:
    """For every count series and UTC day, the busiest merged minute and its count; the earliest minute
    wins ties and NaN ranks above every number."""
    counts = partials.where(F.col("name").endswith(".count"))
    merged = counts.groupBy("name", "interval_ts").agg(F.sum("value").alias("value"))
    peak = F.max(F.struct(F.col("value"), (-F.unix_micros("interval_ts")).alias("neg_ts")))
    return (
        merged.groupBy("name", F.date_trunc("day", "interval_ts").alias("day_start"))
        .agg(peak.alias("_peak"))
        .select(
            "name",
            "day_start",
            F.col("_peak.value").alias("peak_value"),
            F.timestamp_micros(-F.col("_peak.neg_ts")).alias("peak_minute"),
        )
    )


USUAL_DAYS_BACK = (7, 14, 21, 28)


def unusual_days(partials: DataFrame, min_level: float = 10.0) -> DataFrame:
    """Days on which a count series ran at over double or under half its usual level: the median of the
    same weekday's totals in the four weeks before. Days without rows count as 0, so a series that stopped
    shows until the last day that any count series has; a series is judged from its 29th day on.

    A day can only stand out if it or one of the four days it is compared with has rows. So each daily
    total is handed to the days it takes part in, and empty days need no rows of their own."""
    totals = (
        partials.where(F.col("name").endswith(".count") & ~F.isnan("value"))
        .groupBy("name", F.to_date("interval_ts").alias("day"))
        .agg(F.sum("value").alias("total"))
    )
    last_day = totals.agg(F.max("day")).first()[0]
    first_days = totals.groupBy("name").agg(F.min("day").alias("_first"))
    offsets = (0, *USUAL_DAYS_BACK)
    shares = totals.select(
        "name", "total", "day", F.explode(F.array(*[F.lit(n) for n in offsets])).alias("_back")
    ).withColumn("day", F.date_add("day", F.col("_back")))
    of_day = [F.coalesce(F.sum(F.when(F.col("_back") == n, F.col("total"))), F.lit(0.0)).alias(f"_t{n}") for n in offsets]
    ranked = F.array_sort(F.array(*[F.col(f"_t{n}") for n in USUAL_DAYS_BACK]))
    usual = (ranked[1] + ranked[2]) / 2
    return (
        shares.where(F.col("day") <= F.lit(last_day))
        .groupBy("name", "day").agg(*of_day)
        .join(first_days, "name")
        .where(F.col("day") >= F.date_add("_first", max(USUAL_DAYS_BACK)))
        .select("name", "day", F.col("_t0").alias("total"), usual.alias("usual"))
        .where((F.col("total") > 2 * F.col("usual")) | (F.col("total") < F.col("usual") / 2))
        .where(F.greatest("total", "usual") >= min_level)
    )


def series_granularity_report(
    partials: DataFrame,
    name: str = "checkout.amount.sum",
    start="2023-10-01T00:00:00Z",
    end="2024-03-31T23:59:00Z",
    zone: str = "Europe/Berlin",
    granularities=cal.GRANULARITIES,
    functions=cal.AGG_FUNCTIONS,
) -> DataFrame:
    """One series in one zone at every granularity and function, in one pass: the series is scanned
    and merged per minute once, bucket stats come from ``granularity_stats``, and every function is
    read off the same stats (AGG_NONE is the series' own function)."""
    cal.check_query(_py_ts(start), _py_ts(end), zone, "GRAN_DAY")
    merged = merged_minutes(select_series(partials, name, start, end))
    stats = granularity_stats(merged, ["name"], zone, granularities)
    fn = F.explode(F.array(*[F.lit(f) for f in functions])).alias("function")
    return stats.select("*", fn).select(
        "granularity", "function", "bucket_start", _pick(function_column(F.col("function"))).alias("value")
    )
