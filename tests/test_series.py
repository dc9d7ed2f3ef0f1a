"""Calendar buckets, series queries and request batches, checked against plain-Python versions."""

import datetime as dt
import math
from collections import defaultdict
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from eventide.functions import calendar as cal
from eventide.operators import requests as Q
from eventide.operators import series as S
from eventide.plans.settled import answers_with_settled, read_settled, update_settled
from eventide.schemas import INTERVAL

UTC = dt.timezone.utc
ZONES = ["UTC", "America/Denver", "Asia/Kathmandu", "Australia/Lord_Howe", "Pacific/Chatham", "America/Sao_Paulo",
         "Europe/Berlin"]


def py_bucket(ts: dt.datetime, zone: str, gran: str) -> dt.datetime:
    """Bucket start computed with zoneinfo, the expected value for the Spark expressions."""
    ts = ts.replace(tzinfo=UTC) if ts.tzinfo is None else ts
    z = ZoneInfo(zone)
    loc = ts.astimezone(z)
    if gran == "GRAN_MINUTE":
        return ts.replace(second=0, microsecond=0)
    if gran == "GRAN_HOUR":
        return loc.replace(minute=0, second=0, microsecond=0).astimezone(UTC)
    d = loc.date()
    if gran == "GRAN_DAY":
        start = d
    elif gran == "GRAN_WEEK":
        start = d - dt.timedelta(days=d.isoweekday() % 7)
    elif gran == "GRAN_ISOWEEK":
        start = d - dt.timedelta(days=d.isoweekday() - 1)
    elif gran == "GRAN_MONTH":
        start = d.replace(day=1)
    elif gran == "GRAN_QUARTER":
        start = d.replace(month=(d.month - 1) // 3 * 3 + 1, day=1)
    elif gran == "GRAN_YEAR":
        start = d.replace(month=1, day=1)
    else:
        start = dt.date.fromisocalendar(d.isocalendar()[0], 1, 1)
    return dt.datetime.combine(start, dt.time(0), tzinfo=z).astimezone(UTC)


def as_utc(x: dt.datetime) -> dt.datetime:
    return x.replace(tzinfo=UTC)


def partials_df(spark, rows):
    """rows: (name, interval_ts, value); insert ids and times are filled in."""
    data = [(n, t, i, float(v), t) for i, (n, t, v) in enumerate(rows)]
    return spark.createDataFrame(data, INTERVAL)


def test_calendar_buckets_match_zoneinfo(spark, data_dir):
    partials = spark.read.parquet(f"{data_dir}/sf0.001/interval_partials.parquet")
    out = S.calendar_buckets(partials, ZONES).collect()
    assert len(out) == partials.select("interval_ts").distinct().count() * len(ZONES) * 9
    bad = [r for r in out if as_utc(r["bucket_start"]) != py_bucket(r["interval_ts"], r["time_zone"], r["granularity"])]
    assert bad == []


def test_clock_change_and_calendar_edges(spark):
    rows = [
        ("America/Denver", "GRAN_HOUR", dt.datetime(2020, 11, 1, 7, 30), dt.datetime(2020, 11, 1, 7, 0)),
        ("America/Denver", "GRAN_HOUR", dt.datetime(2020, 11, 1, 8, 30), dt.datetime(2020, 11, 1, 8, 0)),
        ("Asia/Kathmandu", "GRAN_HOUR", dt.datetime(2024, 1, 1, 0, 0), dt.datetime(2023, 12, 31, 23, 15)),
        ("UTC", "GRAN_WEEK", dt.datetime(2021, 1, 3, 12, 0), dt.datetime(2021, 1, 3)),
        ("UTC", "GRAN_ISOWEEK", dt.datetime(2021, 1, 3, 12, 0), dt.datetime(2020, 12, 28)),
        ("UTC", "GRAN_ISOYEAR", dt.datetime(2021, 1, 3, 12, 0), dt.datetime(2019, 12, 30)),
        ("Australia/Lord_Howe", "GRAN_HOUR", dt.datetime(2023, 9, 30, 15, 40), dt.datetime(2023, 9, 30, 15, 30)),
    ]
    df = spark.createDataFrame([(z, g, t.replace(tzinfo=UTC)) for z, g, t, _ in rows], "z string, g string, t timestamp")
    got = df.select(cal.bucket_start(F.col("t"), F.col("z"), F.col("g")).alias("b")).collect()
    assert [r["b"] for r in got] == [e for *_, e in rows]
    for z, g, t, e in rows:
        assert py_bucket(t, z, g) == e.replace(tzinfo=UTC)


def test_example_series(spark):
    day = dt.datetime(2020, 10, 30, tzinfo=UTC)
    p = partials_df(spark, [("example", day.replace(hour=19, minute=40, second=22), 100),
                            ("example", day.replace(hour=19, minute=55, second=22), 200)])
    rng = ("2020-10-29T00:00:00Z", "2020-11-01T00:00:00Z")

    def vals(gran, func):
        out = S.interval_values_reaggregated(p, "example", *rng, "UTC", gran, func).orderBy("bucket_start").collect()
        return [(r["bucket_start"].strftime("%Y-%m-%d %H:%M"), r["value"]) for r in out]

    assert vals("GRAN_MINUTE", "AGG_SUM") == [("2020-10-30 19:40", 100.0), ("2020-10-30 19:55", 200.0)]
    assert vals("GRAN_HOUR", "AGG_SUM") == [("2020-10-30 19:00", 300.0)]
    assert vals("GRAN_DAY", "AGG_AVG") == [("2020-10-30 00:00", 150.0)]
    assert vals("GRAN_YEAR", "AGG_AVG") == [("2020-01-01 00:00", 150.0)]
    with pytest.raises(ValueError):
        S.interval_values(p, "example", rng[0], rng[0], "UTC", "GRAN_DAY")
    with pytest.raises(ValueError):
        S.interval_values(p, "example", *rng, "Mars/Olympus_Mons", "GRAN_DAY")


def test_end_is_inclusive_unless_asked(spark):
    t = dt.datetime(2024, 1, 1, 0, 5, tzinfo=UTC)
    p = partials_df(spark, [("a.count", t, 1)])
    assert S.select_series(p, "a.count", "2024-01-01T00:00:00Z", t).count() == 1
    assert S.select_series(p, "a.count", "2024-01-01T00:00:00Z", t, end_inclusive=False).count() == 0


def test_late_partials_merge_to_the_true_value(spark):
    t = dt.datetime(2024, 1, 1, 0, 5, tzinfo=UTC)
    p = partials_df(spark, [("a.count", t, 4), ("a.count", t, 3)])
    for func in ("AGG_SUM", "AGG_MAX", "AGG_AVG", "AGG_NONE"):
        got = S.interval_values_reaggregated(p, "a.count", "2024-01-01T00:00:00Z", "2024-01-02T00:00:00Z", "UTC",
                                             "GRAN_DAY", func).first()["value"]
        assert got == 7.0


def test_list_series_and_merge_functions(spark):
    t = dt.datetime(2024, 1, 1, tzinfo=UTC)
    p = partials_df(spark, [(n, t, 1) for n in ["example1.count", "example1.attr.min", "x.MAX", "legacy_import", "ex.max"]])
    got = {r["name"]: r["merge_function"] for r in S.list_series(p, "example").collect()}
    assert got == {"example1.count": "sum", "example1.attr.min": "min"}
    allnames = {r["name"]: r["merge_function"] for r in S.list_series(p, "").collect()}
    assert allnames["x.MAX"] == "sum" and allnames["ex.max"] == "max" and len(allnames) == 5


def py_merge(name, values):
    if any(math.isnan(v) for v in values):
        return float("nan")
    if name.endswith(".min"):
        return min(values)
    if name.endswith(".max"):
        return max(values)
    return sum(values)


def py_apply(func, values):
    if any(math.isnan(v) for v in values):
        return float("nan")
    return {"sum": sum, "min": min, "max": max, "avg": lambda xs: sum(xs) / len(xs)}[func](values)


def same(a, b):
    if a is None or b is None:
        return a is b
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def test_answer_series_requests_matches_brute_force(spark, sf001):
    partials = spark.read.parquet(f"{sf001}/interval_partials.parquet")
    requests = spark.read.parquet(f"{sf001}/series_requests.parquet")
    got = {(r["request_id"], r["bucket_start"]): (r["value"], r["error"])
           for r in Q.answer_series_requests(spark, requests, partials).collect()}

    rows = partials.select("name", "interval_ts", "value").collect()
    by_name = defaultdict(list)
    for r in rows:
        by_name[r["name"]].append((as_utc(r["interval_ts"]), r["value"]))
    expected = {}
    for q in requests.collect():
        zone = q["time_zone"] if q["time_zone"] not in (None, "") else "UTC"
        gran = q["granularity"] or "GRAN_MINUTE"
        func = q["aggregate_function"] or "AGG_NONE"
        start, end = as_utc(q["start_ts"]), as_utc(q["end_ts"])
        error = None
        if not start < end:
            error = "bad range"
        elif zone not in cal.zone_ids():
            error = "bad zone"
        elif gran not in cal.GRANULARITIES:
            error = "bad granularity"
        elif func not in cal.AGG_FUNCTIONS:
            error = "bad function"
        if error:
            expected[(q["request_id"], None)] = (None, error)
            continue
        minutes = defaultdict(list)
        for t, v in by_name.get(q["name"], []):
            if start <= t <= end:
                minutes[t].append(v)
        buckets = defaultdict(list)
        for t, vs in minutes.items():
            buckets[py_bucket(t, zone, gran)].append(py_merge(q["name"], vs))
        own = "min" if q["name"].endswith(".min") else "max" if q["name"].endswith(".max") else "sum"
        g = own if func == "AGG_NONE" else cal.FUNCTION_OF[func]
        for b, vs in buckets.items():
            expected[(q["request_id"], b.replace(tzinfo=None))] = (py_apply(g, vs), None)
    assert set(got) == set(expected)
    for k, (value, error) in expected.items():
        assert got[k][1] == error
        assert same(got[k][0], value), k


def test_daily_peak_minute_prefers_nan_then_earliest(spark):
    d = dt.datetime(2024, 1, 1, tzinfo=UTC)
    p = partials_df(spark, [
        ("a.count", d.replace(minute=1), 5), ("a.count", d.replace(minute=2), 3), ("a.count", d.replace(minute=2), 2),
        ("b.count", d.replace(minute=3), 1), ("b.count", d.replace(minute=4), float("nan")),
        ("b.count", d.replace(minute=5), float("nan")), ("c.sum", d, 9),
    ])
    got = {r["name"]: r for r in S.daily_peak_minute(p).collect()}
    assert set(got) == {"a.count", "b.count"}
    assert got["a.count"]["peak_value"] == 5.0 and got["a.count"]["peak_minute"].minute == 1
    assert math.isnan(got["b.count"]["peak_value"]) and got["b.count"]["peak_minute"].minute == 4


def test_report_laws(spark, sf001):
    partials = spark.read.parquet(f"{sf001}/interval_partials.parquet")
    rep = S.series_granularity_report(partials).collect()
    table = defaultdict(dict)
    for r in rep:
        table[(r["granularity"], r["bucket_start"])][r["function"]] = r["value"]
    assert {g for g, _ in table} == set(cal.GRANULARITIES)
    for vals in table.values():
        if not any(math.isnan(v) for v in vals.values()):
            assert vals["AGG_MIN"] <= vals["AGG_AVG"] + 1e-9 and vals["AGG_AVG"] <= vals["AGG_MAX"] + 1e-9
            assert same(vals["AGG_NONE"], vals["AGG_SUM"])


def test_localize_shows_the_repeated_hour_twice(spark, sf001):
    partials = spark.read.parquet(f"{sf001}/interval_partials.parquet")
    t1 = dt.datetime(2023, 11, 5, 7, 30, tzinfo=UTC)
    t2 = dt.datetime(2023, 11, 5, 8, 30, tzinfo=UTC)
    p = partials.unionByName(partials_df(spark, [("page_view.count", t1, 1), ("page_view.count", t2, 1)]))
    values = S.interval_values(p, "page_view.count", "2023-11-04T00:00:00Z", "2023-11-06T23:59:00Z",
                               "America/Denver", "GRAN_HOUR")
    out = S.localize_intervals(values, "America/Denver").collect()
    assert [r["bucket_start"] for r in out] == sorted(r["bucket_start"] for r in out)
    ones = [r for r in out if r["local_start"] == dt.datetime(2023, 11, 5, 1, 0)]
    assert sorted(r["utc_offset_seconds"] for r in ones) == [-25200, -21600]


def test_pack_keeps_arrays_aligned(spark):
    d = dt.datetime(2024, 1, 1, tzinfo=UTC)
    p = partials_df(spark, [("checkout.n.sum", d + dt.timedelta(days=2), 2), ("checkout.n.sum", d, 1)])
    values = S.interval_values(p, "checkout.n.sum", "2023-01-01T00:00:00Z", "2025-01-01T00:00:00Z", "UTC", "GRAN_DAY")
    r = S.pack_intervals(values).first()
    assert r["timestamps"] == [int(d.timestamp()), int(d.timestamp()) + 2 * 86400] and r["values"] == [1.0, 2.0]


def test_cacheable_requests(spark):
    rows = [(1, "x", dt.datetime(2020, 10, 1, tzinfo=UTC), dt.datetime(2020, 10, 31, tzinfo=UTC), False,
             dt.datetime(2020, 12, 31, 20, tzinfo=UTC)),
            (2, "x", dt.datetime(2020, 10, 1, tzinfo=UTC), dt.datetime(2020, 10, 31, tzinfo=UTC), False,
             dt.datetime(2020, 10, 31, 20, tzinfo=UTC)),
            (3, "x", dt.datetime(2020, 10, 1, tzinfo=UTC), dt.datetime(2020, 10, 31, tzinfo=UTC), True,
             dt.datetime(2020, 12, 31, 20, tzinfo=UTC))]
    df = spark.createDataFrame(rows, "request_id long, name string, start_ts timestamp, end_ts timestamp, "
                                     "no_cache boolean, requested_at timestamp")
    got = {r["request_id"]: r["cacheable"] for r in Q.cacheable_requests(df, dt.timedelta(days=1)).collect()}
    assert got == {1: True, 2: False, 3: False}


def test_settled_results_give_the_live_answers(spark, sf001, workdir):
    partials = spark.read.parquet(f"{sf001}/interval_partials.parquet")
    requests = spark.read.parquet(f"{sf001}/series_requests.parquet")
    now = dt.datetime(2024, 6, 1, tzinfo=UTC)
    zone = F.when(F.col("time_zone").isNull() | (F.col("time_zone") == ""), "UTC").otherwise(F.col("time_zone"))
    requests = requests.where(zone.isin("UTC", "America/Denver")).withColumn("requested_at", F.lit(now))
    update_settled(spark, partials, f"{workdir}/settled", now, granularities=cal.GRANULARITIES, functions=cal.AGG_FUNCTIONS)
    combined = {(r[0], r[1]): (r[2], r[3]) for r in
                answers_with_settled(spark, requests, partials, f"{workdir}/settled", requested_at=now).collect()}
    live = {(r[0], r[1]): (r[2], r[3]) for r in Q.answer_series_requests(spark, requests, partials).collect()}
    assert set(combined) == set(live)
    for k in live:
        assert combined[k][1] == live[k][1] and same(combined[k][0], live[k][0]), k


def test_select_series_prunes_store_days(spark, sf001, workdir):
    from eventide.sources import tables

    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    partials = spark.read.parquet(f"{sf001}/interval_partials.parquet").select("name", "interval_ts", "value")
    tables.write_intervals(partials, f"{workdir}/store", "b1")
    store = tables.read_intervals(spark, f"{workdir}/store")
    picked = S.select_series(store, "checkout.amount.sum", "2023-12-01T00:00:00Z", "2024-01-31T23:59:00Z")
    plan = picked._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "day#" in plan.split("PartitionFilters: [")[1].split("]")[0]
    expected = partials.where(
        (F.col("name") == "checkout.amount.sum")
        & F.col("interval_ts").between(F.lit("2023-12-01T00:00:00Z").cast("timestamp"), F.lit("2024-01-31T23:59:00Z").cast("timestamp"))
    )
    assert picked.count() == expected.count()


# Clock changes whose shifts are whole hours at local hour boundaries (instants every 10 minutes over
# 36 hours around each): spring and autumn in Denver and Berlin, midnight changes in Havana and Sao
# Paulo, and the half-hour spring gap in Lord Howe.
TRANSITIONS = [
    ("America/Denver", dt.datetime(2023, 11, 5, 8)), ("America/Denver", dt.datetime(2024, 3, 10, 9)),
    ("Europe/Berlin", dt.datetime(2023, 10, 29, 1)), ("Europe/Berlin", dt.datetime(2024, 3, 31, 1)),
    ("America/Havana", dt.datetime(2023, 11, 5, 5)), ("America/Havana", dt.datetime(2024, 3, 10, 5)),
    ("America/Sao_Paulo", dt.datetime(2018, 11, 4, 3)), ("America/Sao_Paulo", dt.datetime(2019, 2, 17, 2)),
    ("Australia/Lord_Howe", dt.datetime(2023, 9, 30, 15, 30)),
]


def test_buckets_around_clock_changes_match_zoneinfo(spark):
    rows = []
    for zone, at in TRANSITIONS:
        for k in range(-108, 108):
            rows.append((zone, (at + dt.timedelta(minutes=10 * k)).replace(tzinfo=UTC)))
    df = spark.createDataFrame(rows, "z string, t timestamp")
    grans = F.explode(F.array(*[F.lit(g) for g in cal.GRANULARITIES])).alias("g")
    out = df.select("z", "t", grans).select(
        "z", "t", "g", cal.bucket_start(F.col("t"), F.col("z"), F.col("g")).alias("b")
    ).collect()
    bad = [(r["z"], r["t"], r["g"], r["b"]) for r in out if as_utc(r["b"]) != py_bucket(r["t"], r["z"], r["g"])]
    assert bad == []
    for zone in ("America/Denver", "Europe/Berlin"):
        for g in ("GRAN_DAY", "GRAN_HOUR"):
            literal = df.where(F.col("z") == zone).select(
                "t", cal.bucket_start(F.col("t"), zone, g).alias("b")
            ).collect()
            assert all(as_utc(r["b"]) == py_bucket(r["t"], zone, g) for r in literal)


def test_large_request_batches_join_by_day_with_the_same_answers(spark, sf001, monkeypatch):
    partials = spark.read.parquet(f"{sf001}/interval_partials.parquet")
    requests = spark.read.parquet(f"{sf001}/series_requests.parquet")
    broadcast = {(r[0], r[1]): (r[2], r[3]) for r in Q.answer_series_requests(spark, requests, partials).collect()}
    monkeypatch.setattr(Q, "REQUESTS_BROADCAST_LIMIT", -1)
    shuffled_df = Q.answer_series_requests(spark, requests, partials)
    plan = shuffled_df._jdf.queryExecution().executedPlan().toString()
    assert "_pday" in plan and "_day" in plan
    shuffled = {(r[0], r[1]): (r[2], r[3]) for r in shuffled_df.collect()}
    assert set(shuffled) == set(broadcast)
    for k, (v, e) in broadcast.items():
        assert shuffled[k][1] == e and same(shuffled[k][0], v)


def test_served_requests_are_answers_over_the_rows_committed_by_then(spark, sf001):
    partials = spark.read.parquet(f"{sf001}/interval_partials.parquet")
    requests = spark.read.parquet(f"{sf001}/series_requests.parquet")
    served = {r["request_id"]: r for r in Q.serve_requests(spark, requests, partials).collect()}
    accepted = Q.validate_series_requests(spark, requests).where("error IS NULL")
    assert set(served) == {r[0] for r in accepted.select("request_id").collect()}
    # The requests whose read time falls among the commits, one at a time.
    last = partials.agg({"insert_ts": "max"}).first()[0]
    some = [i for i, r in sorted(served.items()) if r["values"] and r["read_timestamp"] < last][:5]
    some += [i for i, r in sorted(served.items()) if len(r["values"]) > 3][:3]
    for i in some:
        one = requests.where(f"request_id = {i}")
        seen = partials.where(partials["insert_ts"] <= served[i]["read_timestamp"])
        want = Q.answer_series_requests(spark, one, seen).orderBy("bucket_start").collect()
        assert served[i]["timestamps"] == [int(r["bucket_start"].timestamp()) for r in want]
        assert all(same(a, r["value"]) for a, r in zip(served[i]["values"], want))


def many_requests(spark, n, read_after):
    """Requests for 40 days of one series, which has a row every ten minutes and a late one every tenth day."""
    first = F.lit("2024-01-01T00:00:00Z").cast("timestamp")
    after = lambda minutes: first + F.make_dt_interval(mins=minutes)
    row = lambda at, late: (F.lit("x.count").alias("name"), after(at).alias("interval_ts"), F.col("id").alias("insert_id"), F.lit(1.0).alias("value"), after(at + late).alias("insert_ts"))
    partials = spark.range(40 * 144).select(*row((F.col("id") * 10).cast("int"), F.lit(1)))
    partials = partials.unionByName(spark.range(4).select(*row((F.col("id") * 14400 + 5000).cast("int"), F.lit(5 * 1440))))
    requests = spark.range(n).select(
        F.col("id").alias("request_id"), F.lit("x.count").alias("name"), after(F.lit(5)).alias("start_ts"), after(F.lit(40 * 1440 - 5)).alias("end_ts"),
        F.lit("Asia/Kathmandu").alias("time_zone"), F.lit("GRAN_MONTH").alias("granularity"), F.lit("AGG_SUM").alias("aggregate_function"),
        F.lit(False).alias("no_cache"), after(F.lit(read_after * 1440)).alias("requested_at"),
    )
    return requests, partials


def test_an_answer_as_of_a_time_takes_few_sums_however_many_rows_are_in_range(spark):
    requests, partials = many_requests(spark, 20, read_after=35)
    served = Q.serve_requests(spark, requests, partials).collect()
    # Up to the read time, without the first row; the late row of day 33 isn't committed by then.
    assert {sum(r["values"]) for r in served} == {35 * 144 - 1 + 3.0}
    accepted = Q.validate_series_requests(spark, requests).withColumn("read_timestamp", F.col("requested_at") - F.expr("INTERVAL 1 MINUTE"))
    assert Q.request_parts(partials, Q._request_columns(accepted), as_of=True).count() < 20 * 150


def test_an_answer_from_all_rows_takes_few_sums_however_many_are_in_range(spark):
    requests, partials = many_requests(spark, 20, read_after=35)
    answers = Q.answer_series_requests(spark, requests, partials).groupBy("request_id").sum("value").collect()
    assert {r[1] for r in answers} == {40 * 144 - 1 + 4.0}
    accepted = Q.validate_series_requests(spark, requests)
    assert Q.request_parts(partials, Q._request_columns(accepted), as_of=False).count() < 20 * 100


def py_next_bucket(start_utc: dt.datetime, zone: str, gran: str) -> dt.datetime:
    z = ZoneInfo(zone)
    d = start_utc.astimezone(z).date()
    if gran == "GRAN_DAY":
        nxt = d + dt.timedelta(days=1)
    elif gran in ("GRAN_WEEK", "GRAN_ISOWEEK"):
        nxt = d + dt.timedelta(days=7)
    elif gran == "GRAN_MONTH":
        nxt = (d.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    else:
        raise AssertionError(gran)
    return dt.datetime.combine(nxt, dt.time(0), tzinfo=z).astimezone(UTC)


def test_materialize_settled_matches_brute_force(spark, sf001, workdir):
    partials = spark.read.parquet(f"{sf001}/interval_partials.parquet")
    now = dt.datetime(2024, 4, 1, tzinfo=UTC)
    update_settled(spark, partials, workdir, now)
    got = {(r["name"], r["time_zone"], r["granularity"], r["function"], as_utc(r["bucket_start"])): r["value"]
           for r in read_settled(spark, workdir).collect()}
    read_ts = now - dt.timedelta(minutes=1)
    minutes = defaultdict(list)
    for r in partials.collect():
        if as_utc(r["insert_ts"]) <= read_ts:
            minutes[(r["name"], as_utc(r["interval_ts"]))].append(r["value"])
    merged = {k: py_merge(k[0], v) for k, v in minutes.items()}
    want = {}
    for zone in ("UTC", "America/Denver"):
        for gran in ("GRAN_DAY", "GRAN_WEEK", "GRAN_MONTH"):
            buckets = defaultdict(list)
            for (name, ts), value in merged.items():
                buckets[(name, py_bucket(ts, zone, gran))].append(value)
            for (name, start), values in buckets.items():
                if py_next_bucket(start, zone, gran) > now - dt.timedelta(hours=168):
                    continue
                own = "min" if name.endswith(".min") else "max" if name.endswith(".max") else "sum"
                want[(name, zone, gran, "AGG_NONE", start)] = py_apply(own, values)
                want[(name, zone, gran, "AGG_AVG", start)] = py_apply("avg", values)
    assert set(got) == set(want)
    for k, v in want.items():
        assert same(got[k], v), k


def test_one_level_and_two_level_paths_agree(spark, sf001):
    partials = spark.read.parquet(f"{sf001}/interval_partials.parquet")
    names = [r["name"] for r in S.list_series(partials).collect()]
    sample = [n for n in names if n.endswith(".count")][:2] + [n for n in names if n.endswith((".min", ".max"))][:2]
    for name in sample:
        for zone, gran in (("America/Denver", "GRAN_DAY"), ("Asia/Kathmandu", "GRAN_HOUR"), ("UTC", "GRAN_ISOYEAR")):
            one = {r["bucket_start"]: r["value"] for r in
                   S.interval_values(partials, name, "2023-10-01T00:00:00Z", "2024-04-01T00:00:00Z", zone, gran).collect()}
            merged = S.merged_minutes(S.select_series(partials, name, "2023-10-01T00:00:00Z", "2024-04-01T00:00:00Z"))
            two_df = S.bucket_values(merged, ["name"], cal.bucket_start(F.col("interval_ts"), zone, gran),
                                     S.function_column("AGG_NONE"))
            two = {r["bucket_start"]: r["value"] for r in two_df.collect()}
            assert set(one) == set(two)
            for k in one:
                assert same(one[k], two[k]), (name, zone, gran, k)


def test_validate_and_cacheable_requests_match_brute_force(spark, sf001):
    requests = spark.read.parquet(f"{sf001}/series_requests.parquet")
    checked = {r["request_id"]: r for r in Q.validate_series_requests(spark, requests).collect()}
    cacheable = {r["request_id"]: r["cacheable"] for r in
                 Q.cacheable_requests(Q.validate_series_requests(spark, requests).where("error is null")).collect()}

    def ms(t):
        return as_utc(t).replace(microsecond=t.microsecond // 1000 * 1000)

    for q in requests.collect():
        zone = q["time_zone"] if q["time_zone"] not in (None, "") else "UTC"
        gran = q["granularity"] or "GRAN_MINUTE"
        func = q["aggregate_function"] or "AGG_NONE"
        error = ("bad range" if not q["start_ts"] < q["end_ts"] else "bad zone" if zone not in cal.zone_ids()
                 else "bad granularity" if gran not in cal.GRANULARITIES else "bad function" if func not in cal.AGG_FUNCTIONS
                 else None)
        got = checked[q["request_id"]]
        assert (got["time_zone"], got["granularity"], got["function"], got["error"]) == (zone, gran, func, error)
        if error is None:
            want = (not q["no_cache"]) and ms(q["end_ts"]) < ms(q["requested_at"]) - dt.timedelta(hours=168)
            assert cacheable[q["request_id"]] == want
        else:
            assert q["request_id"] not in cacheable


def test_pack_intervals_matches_brute_force(spark, sf001):
    from eventide.plans import on_tables

    partials = spark.read.parquet(f"{sf001}/interval_partials.parquet").where(F.col("name").startswith("checkout."))
    days = defaultdict(lambda: defaultdict(list))
    for r in partials.collect():
        t = as_utc(r["interval_ts"])
        days[r["name"]][int(dt.datetime(t.year, t.month, t.day, tzinfo=UTC).timestamp())].append(r["value"])
    got = {r["name"]: (r["timestamps"], r["values"]) for r in on_tables.pack_intervals(spark, sf001).collect()}
    assert set(got) == set(days)
    for name, buckets in days.items():
        stamps, values = got[name]
        assert stamps == sorted(buckets)
        for s_, v in zip(stamps, values):
            assert same(v, py_merge(name, buckets[s_]))
