"""Rules, measurements, per-minute rollups, arrival windows and late partials."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from eventide.operators import rollup as R
from eventide.schemas import ROLLUP_RULE

UTC = dt.timezone.utc
EVENTS_SCHEMA = (
    "id string, type string, customer string, timestamp timestamp, publish_time timestamp, "
    "attributes map<string, struct<bool_value:boolean,int_value:bigint,float_value:double,string_value:string,"
    "bytes_value:binary,timestamp_value:timestamp,duration_value:bigint>>"
)


def v(int_value=None, float_value=None, string_value=None, duration_value=None):
    return (None, int_value, float_value, string_value, None, None, duration_value)


def at(h, m, s, day=dt.date(2020, 11, 1)):
    return dt.datetime(day.year, day.month, day.day, h, m, s, tzinfo=UTC)


def rules(spark, rows):
    return spark.createDataFrame(rows, ROLLUP_RULE)


def minutes_rows(df):
    return sorted((r["name"], r["interval_ts"].strftime("%H:%M"), r["value"]) for r in df.collect())


@pytest.fixture
def five_events(spark):
    arrival = at(13, 0, 0)
    rows = [
        ("1", "one", None, at(12, 23, 34), arrival, {}),
        ("2", "one", None, at(12, 23, 36), arrival, {}),
        ("3", "two", None, at(12, 24, 2), arrival, {"int": v(200), "float": v(float_value=404.0)}),
        ("4", "two", None, at(12, 24, 3), arrival, {"int": v(100), "float": v(float_value=300.0)}),
        ("5", "three", None, at(12, 24, 59), arrival,
         {"int": v(200), "float": v(float_value=404.0), "duration": v(duration_value=22 * 60 * 1_000_000)}),
    ]
    return spark.createDataFrame(rows, EVENTS_SCHEMA)


def test_five_events_give_six_rows(spark, five_events):
    spec = rules(spark, [("two", "max", "int"), ("two", "min", "float"), ("three", "sum", "duration")])
    meas = R.measurements(five_events, R.normalize_rollup_rules(spec))
    assert minutes_rows(R.merged_series(meas)) == [
        ("one.count", "12:23", 2.0),
        ("three.count", "12:24", 1.0),
        ("three.duration.sum", "12:24", 1.32e9),
        ("two.count", "12:24", 2.0),
        ("two.float.min", "12:24", 300.0),
        ("two.int.max", "12:24", 200.0),
    ]
    by_func = {r["func"] for r in R.rollup_minutes(meas).collect()}
    assert by_func == {"count", "sum", "min", "max"}


def test_customer_names_and_skipped_attributes(spark):
    t = at(1, 2, 3)
    rows = [
        ("1", "click", "acme", t, t, {"n": v(string_value="7")}),
        ("2", "click", "", t, t, {"n": v(5)}),
        ("3", "video.start", None, t, t, {}),
        ("4", "video", "start", t, t, {}),
    ]
    events = spark.createDataFrame(rows, EVENTS_SCHEMA)
    spec = rules(spark, [("click", "sum", "n"), ("click", "sum", "n"), ("click", "max", "missing")])
    out = minutes_rows(R.merged_series(R.measurements(events, R.normalize_rollup_rules(spec))))
    assert out == [
        ("click..count", "01:02", 1.0),
        ("click..n.sum", "01:02", 5.0),
        ("click.acme.count", "01:02", 1.0),
        ("video.start.count", "01:02", 2.0),
    ]


def test_illegal_rules_are_refused(spark):
    with pytest.raises(R.IllegalRollupRule):
        R.normalize_rollup_rules(rules(spark, [("a", "SUM", "x")]))
    with pytest.raises(R.IllegalRollupRule):
        R.normalize_rollup_rules(rules(spark, [("a", "sum", "")]))
    ok = R.normalize_rollup_rules(rules(spark, [("a", "sum", "geo:lat"), ("a", "sum", "geo:lat"), ("a", "min", "geo:lat")]))
    assert ok.count() == 2


def test_nan_makes_every_function_nan(spark):
    t = at(1, 2, 3)
    rows = [(str(i), "m", None, t, t, {"x": v(float_value=x)}) for i, x in enumerate([1.0, float("nan"), 3.0])]
    events = spark.createDataFrame(rows, EVENTS_SCHEMA)
    spec = rules(spark, [("m", "sum", "x"), ("m", "min", "x"), ("m", "max", "x")])
    out = {r["name"]: r["value"] for r in R.merged_series(R.measurements(events, spec)).collect()}
    assert all(math.isnan(out[f"m.x.{f}"]) for f in ("sum", "min", "max"))
    assert out["m.count"] == 3.0


def test_late_events_add_partials_for_their_own_minute(spark):
    minute = at(10, 0, 0)
    rows = [(f"a{i}", "t", None, minute + dt.timedelta(seconds=i), minute + dt.timedelta(seconds=5), {}) for i in range(4)]
    rows += [(f"b{i}", "t", None, minute + dt.timedelta(seconds=i), minute + dt.timedelta(hours=1), {}) for i in range(3)]
    events = spark.createDataFrame(rows, EVENTS_SCHEMA)
    meas = R.measurements(events, rules(spark, []), keep=["publish_time"])
    windows = R.arrival_windows(meas)
    assert sorted(r["value"] for r in windows.collect()) == [3.0, 4.0]
    late = R.late_partials(windows).first()
    assert (late["partials"], late["value"]) == (2, 7.0)
    assert late["latest_arrival"] == dt.datetime(2020, 11, 1, 11, 0)
    merged = R.merged_series(windows.select("name", "interval_ts", "value")).first()
    assert merged["value"] == 7.0


def test_match_rollups_pairs_distinct_rules(spark, five_events):
    spec = rules(spark, [("two", "max", "int"), ("two", "max", "int"), ("two", "sum", "int"), ("Two", "sum", "int")])
    out = sorted(tuple(r) for r in R.match_rollups(five_events, R.normalize_rollup_rules(spec)).collect())
    assert out == [("3", "max", "int"), ("3", "sum", "int"), ("4", "max", "int"), ("4", "sum", "int")]


def test_rules_are_broadcast(spark, five_events):
    spec = rules(spark, [("two", "max", "int")])
    plan = R.measurements(five_events, spec)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_rollup_counts_sum_to_valid_events(spark, sf001):
    from eventide.operators import ingest as ops
    from eventide.plans.ingest import stage_batch

    valid = ops.valid_only(stage_batch(spark.read.parquet(f"{sf001}/messages.parquet")))
    events = valid.select(*ops.event_columns("event"), "publish_time")
    spec = spark.read.parquet(f"{sf001}/rollup_rules.parquet")
    counts = R.rollup_count(R.measurements(events, R.normalize_rollup_rules(spec)))
    total = counts.agg(F.sum("value")).first()[0]
    assert total == valid.count()


def test_late_arrivals_classes(spark):
    from eventide.plans.reports import late_arrivals

    base = dt.datetime(2024, 3, 1, 12, 0, tzinfo=UTC)
    offsets = [-5, 10, 600, 7200, 3 * 86400]
    rows = [(str(i), "t", None, base, base + dt.timedelta(seconds=s), {}) for i, s in enumerate(offsets)]
    events = spark.createDataFrame(rows, EVENTS_SCHEMA)
    got = {(r["lateness"]): r["events"] for r in late_arrivals(events).collect()}
    assert got == {"ahead": 1, "under_1m": 1, "under_1h": 1, "under_1d": 1, "over_1d": 1}


def test_any_split_into_batches_merges_to_the_same_rollup(spark, data_dir, workdir):
    from eventide.operators import ingest as ops
    from eventide.plans.ingest import stage_batch
    from eventide.plans.rollup import partial_rows
    from eventide.sources import tables

    valid = ops.valid_only(stage_batch(spark.read.parquet(f"{data_dir}/sf0.001/messages.parquet")))
    events = valid.select(*ops.event_columns("event"), "publish_time")
    rules = R.normalize_rollup_rules(spark.read.parquet(f"{data_dir}/sf0.001/rollup_rules.parquet"))
    whole = {(r[0], r[1]): r[2] for r in R.merged_series(R.measurements(events, rules)).collect()}
    for parts in (2, 5):
        store = f"{workdir}/store-{parts}"
        for i in range(parts):
            piece = events.where(F.pmod(F.xxhash64("id"), F.lit(parts)) == i)
            tables.write_intervals(partial_rows(piece, rules), store, f"part-{i}")
        merged = R.merged_series(tables.read_intervals(spark, store).select("name", "interval_ts", "value"))
        got = {(r[0], r[1]): r[2] for r in merged.collect()}
        assert set(got) == set(whole)
        for k, v in whole.items():
            assert (math.isnan(v) and math.isnan(got[k])) or math.isclose(got[k], v, rel_tol=1e-9, abs_tol=1e-9), k
