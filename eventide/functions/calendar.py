"""Calendar buckets of a time zone, as built-in Spark expressions.

``bucket_start(ts, zone, granularity)`` is the instant at which the calendar bucket holding ``ts``
begins in ``zone``: local minute, hour, day, week (from Sunday), ISO week (from Monday), month,
quarter, year or ISO year (from the Monday of ISO week 1), with the zone's rules at that date.

The session time zone must be UTC (``eventide.session.configure``). Hours are computed from the
instant, not by converting a truncated local time back, so a repeated local hour stays two buckets.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.errors import DateTimeException
from pyspark.sql import Column
from pyspark.sql import functions as F

# Granularity names of the series API, smallest first.
GRANULARITIES = (
    "GRAN_MINUTE",
    "GRAN_HOUR",
    "GRAN_DAY",
    "GRAN_WEEK",
    "GRAN_ISOWEEK",
    "GRAN_MONTH",
    "GRAN_QUARTER",
    "GRAN_YEAR",
    "GRAN_ISOYEAR",
)
DEFAULT_GRANULARITY = "GRAN_MINUTE"

# Aggregate functions of the series API; AGG_NONE means the series' own merge function.
AGG_FUNCTIONS = ("AGG_NONE", "AGG_SUM", "AGG_MAX", "AGG_MIN", "AGG_AVG")
DEFAULT_FUNCTION = "AGG_NONE"
FUNCTION_OF = {"AGG_SUM": "sum", "AGG_MAX": "max", "AGG_MIN": "min", "AGG_AVG": "avg"}


@lru_cache(maxsize=1)
def zone_ids() -> frozenset[str]:
    """IANA time zone ids known to this process's tz database, exactly as spelled there."""
    import zoneinfo

    return frozenset(zoneinfo.available_timezones())


def valid_zone_ids(spark=None) -> list[str]:
    """Zone ids both the Python tz database and the JVM accept (the JVM computes the buckets)."""
    ids = set(zone_ids())
    if spark is not None and hasattr(spark, "_jvm"):  # a remote session has no JVM to ask
        zones = spark._jvm.java.time.ZoneId
        for unlisted in ids - set(zones.getAvailableZoneIds()):
            try:  # short ids such as EST are understood though not listed
                zones.of(unlisted, zones.SHORT_IDS)
            except DateTimeException:
                ids.discard(unlisted)
    return sorted(ids)


def is_valid_zone(zone: Column, spark=None) -> Column:
    """True when a zone column holds a known IANA zone id, spelled exactly."""
    return F.coalesce(zone.isin(*valid_zone_ids(spark)), F.lit(False))


def _lit(x) -> Column:
    return F.lit(x) if isinstance(x, str) else x


def _midnight(day: Column, zone: Column) -> Column:
    """The instant a local calendar date begins in a zone."""
    return F.to_utc_timestamp(day.cast("timestamp"), zone)


def _start_date(d: Column, granularity: str) -> Column:
    """The local date on which the bucket holding local date ``d`` starts (day and coarser)."""
    if granularity == "GRAN_DAY":
        return d
    if granularity == "GRAN_WEEK":
        return F.date_sub(d, F.dayofweek(d) - 1)
    if granularity == "GRAN_ISOWEEK":
        return F.trunc(d, "week")
    if granularity == "GRAN_MONTH":
        return F.trunc(d, "month")
    if granularity == "GRAN_QUARTER":
        return F.trunc(d, "quarter")
    if granularity == "GRAN_YEAR":
        return F.trunc(d, "year")
    if granularity == "GRAN_ISOYEAR":
        return F.trunc(F.make_date(F.extract(F.lit("YEAROFWEEK"), d), F.lit(1), F.lit(4)), "week")
    raise ValueError(f"unknown granularity {granularity!r}")


def _next_date(start: Column, granularity: str) -> Column:
    """The local date on which the bucket after the one starting at local date ``start`` begins."""
    if granularity == "GRAN_DAY":
        return F.date_add(start, 1)
    if granularity in ("GRAN_WEEK", "GRAN_ISOWEEK"):
        return F.date_add(start, 7)
    if granularity == "GRAN_MONTH":
        return F.add_months(start, 1)
    if granularity == "GRAN_QUARTER":
        return F.add_months(start, 3)
    if granularity == "GRAN_YEAR":
        return F.add_months(start, 12)
    if granularity == "GRAN_ISOYEAR":
        return F.trunc(F.make_date(F.extract(F.lit("YEAROFWEEK"), start) + 1, F.lit(1), F.lit(4)), "week")
    raise ValueError(f"unknown granularity {granularity!r}")


def _offset(seconds: Column, zone: Column) -> Column:
    """A zone's offset from UTC, in seconds, at a Unix time."""
    return F.unix_seconds(F.from_utc_timestamp(F.timestamp_seconds(seconds), zone)) - seconds


def _change_until(last: Column, after: Column, offset: Column, zone: Column) -> Column:
    """The Unix time after ``after`` from which on the clocks have had ``offset``, given that they changed and
    had it at ``last``. Clocks change on quarter-hours of UTC, so the last four are looked at, earliest first."""
    quarter = last - F.pmod(last, F.lit(900))
    found = quarter
    for at in (quarter - 900, quarter - 1800, quarter - 2700):
        found = F.when((at > after) & (_offset(at, zone) == offset), at).otherwise(found)
    return found


def _hour_start(ts: Column, local: Column, zone: Column) -> Column:
    # The instant minus the seconds already elapsed in the local hour keeps a repeated local hour
    # apart. If the clocks changed since then, the bucket begins at the change.
    now, clock = F.unix_seconds(ts), F.unix_seconds(local)
    start = now - F.pmod(clock, F.lit(3600))
    moved = _offset(start, zone) != clock - now
    return F.timestamp_seconds(F.when(moved, _change_until(now, start, clock - now, zone)).otherwise(start))


def _next_hour(start: Column, zone: Column) -> Column:
    """The start of the hour bucket after one: where the clocks change within the hour, else that of the
    instant one hour on."""
    now = F.unix_seconds(start)
    later = _offset(now + 3600, zone)
    # Without a change the bucket holding the instant one hour on begins a full local hour after its own start.
    following = now + 3600 - F.pmod(now + 3600 + later, F.lit(3600))
    return F.timestamp_seconds(F.when(_offset(now, zone) != later, _change_until(now + 3600, now, later, zone)).otherwise(following))


def _static_bucket(ts: Column, zone: Column, granularity: str) -> Column:
    if granularity == "GRAN_MINUTE":
        return F.date_trunc("minute", ts)
    local = F.from_utc_timestamp(ts, zone)
    if granularity == "GRAN_HOUR":
        return _hour_start(ts, local, zone)
    return _midnight(_start_date(F.to_date(local), granularity), zone)


def _static_next(start: Column, zone: Column, granularity: str) -> Column:
    if granularity == "GRAN_MINUTE":
        return start + F.expr("INTERVAL 1 MINUTE")
    if granularity == "GRAN_HOUR":
        return _next_hour(start, zone)
    local_date = F.to_date(F.from_utc_timestamp(start, zone))
    return _midnight(_next_date(local_date, granularity), zone)


def _date_case(granularity: Column, choices, make) -> Column:
    expr = None
    for g in choices:
        if g in ("GRAN_MINUTE", "GRAN_HOUR"):
            continue
        branch = make(g)
        expr = F.when(granularity == g, branch) if expr is None else expr.when(granularity == g, branch)
    return expr


def bucket_start(ts, zone, granularity, choices=GRANULARITIES) -> Column:
    """Start instant of the bucket holding ``ts``; ``zone`` and ``granularity`` may be columns.

    With a granularity column, each row's zone is converted once and only the local date is chosen
    per granularity, so the expression stays small enough for whole-stage code generation."""
    ts_c = F.col(ts) if isinstance(ts, str) else ts
    zone_c = _lit(zone)
    if isinstance(granularity, str):
        if granularity not in GRANULARITIES:
            raise ValueError(f"unknown granularity {granularity!r}")
        return _static_bucket(ts_c, zone_c, granularity)
    local = F.from_utc_timestamp(ts_c, zone_c)
    d = F.to_date(local)
    dated = _date_case(granularity, choices, lambda g: _start_date(d, g))
    out = F.when(granularity == "GRAN_MINUTE", F.date_trunc("minute", ts_c))
    out = out.when(granularity == "GRAN_HOUR", _hour_start(ts_c, local, zone_c))
    return out.when(dated.isNotNull(), _midnight(dated, zone_c)) if dated is not None else out


def time_bucket(ts, zone, granularity) -> Column:
    """The instant at which the calendar bucket holding ``ts`` begins in ``zone`` (see bucket_start)."""
    return bucket_start(ts, zone, granularity)


def next_bucket_start(start, zone, granularity, choices=GRANULARITIES) -> Column:
    """Start instant of the bucket following the one that starts at ``start``."""
    start_c = F.col(start) if isinstance(start, str) else start
    zone_c = _lit(zone)
    if isinstance(granularity, str):
        if granularity not in GRANULARITIES:
            raise ValueError(f"unknown granularity {granularity!r}")
        return _static_next(start_c, zone_c, granularity)
    local_date = F.to_date(F.from_utc_timestamp(start_c, zone_c))
    dated = _date_case(granularity, choices, lambda g: _next_date(local_date, g))
    out = F.when(granularity == "GRAN_MINUTE", start_c + F.expr("INTERVAL 1 MINUTE"))
    out = out.when(granularity == "GRAN_HOUR", _next_hour(start_c, zone_c))
    return out.when(dated.isNotNull(), _midnight(dated, zone_c)) if dated is not None else out


def check_query(start, end, zone: str, granularity: str, function: str | None = None) -> None:
    """Raise ValueError for an empty or reversed range, an unknown zone, granularity or function."""
    if start is not None and end is not None and not (start < end):
        raise ValueError("bad range: start must be before end")
    if zone not in zone_ids():
        raise ValueError(f"bad zone: {zone!r}")
    if granularity not in GRANULARITIES:
        raise ValueError(f"bad granularity: {granularity!r}")
    if function is not None and function not in AGG_FUNCTIONS:
        raise ValueError(f"bad function: {function!r}")
