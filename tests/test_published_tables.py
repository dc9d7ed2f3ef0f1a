"""Attribute percentiles, tables per event type and published value changes against plain-Python versions."""

import datetime as dt
import math
import random
from collections import defaultdict

from pyspark.sql import functions as F

from eventide.plans import percentiles, type_tables, value_changes
from eventide.schemas import EVENT_ROW

UTC = dt.timezone.utc


def test_percentiles_of_any_span_are_within_one_point(spark, workdir):
    draw = random.Random(5)
    first = dt.date(2023, 12, 28)
    rows = [("call", "ms", first + dt.timedelta(days=draw.randrange(12)), draw.lognormvariate(4, 2)) for _ in range(60_000)]
    rows += [("call", "retries", first, float(draw.choice([0, 0, 0, 1]))) for _ in range(999)] + [("once", "ms", first, 7.0)]
    df = spark.createDataFrame(rows, "event_type string, attribute string, day date, value double")
    percentiles.write_daily_summaries(df, workdir)
    summaries = percentiles.read_daily_summaries(spark, workdir)
    for span, of in ((F.trunc("day", "week"), lambda d: d - dt.timedelta(days=d.weekday())), (F.lit(0), lambda d: 0)):
        values = defaultdict(list)
        for kind, name, day, value in rows:
            values[kind, name, of(day)].append(value)
        found = percentiles.percentiles(summaries, span.alias("span")).collect()
        assert len(found) == len(values)
        for r in found:
            exact = values[r.event_type, r.attribute, r.span]
            assert r.measured == len(exact)
            assert min(exact) <= r.p50 <= r.p95 <= r.p99 <= max(exact)
            for name, rank in percentiles.PERCENTILES.items():
                assert sum(v < r[name] for v in exact) <= (rank + 0.01) * len(exact)
                assert sum(v <= r[name] for v in exact) >= (rank - 0.01) * len(exact)


def test_values_that_count_for_percentiles(spark):
    value = "named_struct('int_value', {}, 'float_value', {}, 'duration_value', {})"
    attributes = f"map('a', {value.format(3, 'null', 'null')}, 'b', {value.format('null', 'double(\"NaN\")', 'null')}, 'c', {value.format('null', 'null', 9)})"
    events = spark.sql(f"SELECT type, timestamp'2024-01-01 23:59:59' AS timestamp, {attributes} AS attributes FROM VALUES ('t'), ('T') AS v(type)")
    rules = spark.createDataFrame(
        [("t", "sum", "a"), ("t", "max", "a"), ("t", "odd", "c"), ("t", "sum", "b"), ("t", "sum", "A"), ("t", "sum", None)],
        "event_type string, func string, attribute string",
    )
    found = percentiles.attribute_values(events, rules).collect()
    assert sorted(map(tuple, found)) == [("t", dt.date(2024, 1, 1), "a", 3.0), ("t", dt.date(2024, 1, 1), "c", 9.0)]


def event(number, event_type, **attributes):
    fields = {int: "int_value", float: "float_value", str: "string_value", bool: "bool_value"}
    elements = [{"key": k, **({fields[type(v)]: v} if v is not None else {})} for k, v in attributes.items()]
    at = dt.datetime(2024, 1, 1, tzinfo=UTC)
    return {"id": str(number), "type": event_type, "source": "s", "customer": None, "timestamp": at, "attributes": elements}


def test_tables_of_event_types(spark, workdir):
    rows = [
        event(1, "view", price=1.5, Price="x", id=4),
        event(2, "view", price=2, **{" price": True}),
        event(2, "view", price=2.5),  # a repeated id stays
        event(3, "view", price="free", empty=None),
        event(4, "View"),
        event(5, "tie", n=1),
        event(6, "tie", n="1"),
    ]
    rows[0]["attributes"] += [{"key": "price", "float_value": 3.5}, {"key": "price"}, {"string_value": "no key"}]
    folder = f"{workdir}/tables"
    columns = type_tables.write_type_tables(spark, spark.createDataFrame(rows, EVENT_ROW), folder)
    found = {(r.event_type, r.attribute): r for r in columns.collect()}
    assert {k: (r.kind, r.filled, r.misfits) for k, r in found.items()} == {
        ("view", "price"): ("float_value", 3, 1),
        ("view", "Price"): ("string_value", 1, 0),
        ("view", " price"): ("bool_value", 1, 0),
        ("view", "id"): ("int_value", 1, 0),
        ("tie", "n"): ("int_value", 1, 1),
    }
    table = spark.read.parquet(f"{folder}/{found['view', 'price'].table}")
    assert len({c.lower() for c in table.columns}) == len(table.columns) == 8
    price = found["view", "price"].column
    assert sorted((r["id"], r[price]) for r in table.collect()) == [("1", 3.5), ("2", 2.0), ("2", 2.5), ("3", None)]
    misfits = spark.read.parquet(f"{folder}/misfits").collect()
    assert {(r.event_type, r.id, r.attribute, r.string_value) for r in misfits} == {("view", "3", "price", "free"), ("tie", "6", "n", "1")}
    assert sum(spark.read.parquet(f"{folder}/types/table={n}").count() for n in range(3)) == len(rows)


def test_no_events_give_no_tables(spark, workdir):
    assert type_tables.write_type_tables(spark, spark.createDataFrame([], EVENT_ROW), f"{workdir}/tables").count() == 0


def expected_changes(rows):
    merge = lambda name: min if name.endswith(".min") else max if name.endswith(".max") else sum
    standing, found = defaultdict(list), {}
    for run in sorted({r[3].date() for r in rows}):
        new = defaultdict(list)
        for name, at, value, committed in rows:
            if committed.date() == run:
                new[name, at.date()].append(value)
        for key, values in new.items():
            value_of = lambda v: None if not v else math.nan if any(map(math.isnan, v)) else merge(key[0])(v)
            before = value_of(standing[key])
            standing[key] += values
            found[run, *key] = (value_of(standing[key]), before)
    return found


def test_changes_are_the_same_in_one_go_and_day_by_day(spark, workdir):
    draw = random.Random(2)
    start = dt.datetime(2023, 12, 30, tzinfo=UTC)
    rows = []
    for _ in range(400):
        at = start + dt.timedelta(minutes=draw.randrange(4 * 1440))
        value = math.nan if draw.random() < 0.02 else float(draw.randint(-9, 9))
        rows.append((draw.choice(["a.count", "a.x.min", "a.x.max", "A.x.Min"]), at, value, at + dt.timedelta(hours=draw.choice([0, 1, 30, 70]))))
    partials = spark.createDataFrame(rows, "name string, interval_ts timestamp, value double, insert_ts timestamp")
    wanted = {k: tuple(map(str, v)) for k, v in expected_changes(rows).items()}
    last = max(r[3] for r in rows).date()

    def published(folder):
        return {(r.run_day, r.name, r.day): (str(r.value), str(r.previous)) for r in value_changes.read_changes(spark, folder).collect()}

    whole, daily = f"{workdir}/whole", f"{workdir}/daily"
    value_changes.publish_changes(spark, partials, whole, last)
    for day in (start.date(), start.date() + dt.timedelta(days=2), start.date() + dt.timedelta(days=3), last, last):
        value_changes.publish_changes(spark, partials, daily, day)
    assert published(whole) == published(daily) == wanted
    # A run stopped just before its end is done again.
    value_changes.tables.write_marker(spark, f"{daily}/_finished", (start.date() + dt.timedelta(days=3)).isoformat())
    value_changes.publish_changes(spark, partials, daily, last)
    assert published(daily) == wanted
    latest = {}
    for (_, name, day), (value, _) in sorted(wanted.items()):
        latest[name, day] = value
    assert {(r.name, r.day): str(r.value) for r in value_changes.read_current_values(spark, daily).collect()} == latest
