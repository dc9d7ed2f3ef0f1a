"""Instants near clock changes: hour buckets, time zone ids, and scan bounds on a driver outside UTC."""

import os
import time

import pytest
from pyspark.sql import functions as F

from eventide.functions import calendar as cal
from eventide.operators import requests as Q
from eventide.sources import tables


def instants(spark, values):
    return spark.createDataFrame([(v,) for v in values], "at string").select(F.to_timestamp("at").alias("at"))


@pytest.mark.parametrize(
    "zone, starts",
    [
        ("Pacific/Chatham", ["2024-04-06T13:15:00Z", "2024-04-06T14:00:00Z", "2024-04-06T14:15:00Z"]),
        ("Australia/Lord_Howe", ["2024-04-06T14:00:00Z", "2024-04-06T15:00:00Z", "2024-04-06T15:30:00Z"]),
        ("America/New_York", ["2023-11-05T05:00:00Z", "2023-11-05T06:00:00Z", "2023-11-05T07:00:00Z"]),
    ],
)
def test_hour_buckets_begin_at_a_clock_change(spark, zone, starts):
    df = instants(spark, starts)
    seconds = [r[0] for r in df.select(F.unix_seconds("at")).collect()]
    got = df.select(
        F.unix_seconds(cal.bucket_start(F.col("at") + F.expr("INTERVAL 5 MINUTES"), zone, "GRAN_HOUR")),
        F.unix_seconds(cal.next_bucket_start(F.col("at"), zone, "GRAN_HOUR")),
    ).collect()
    assert [r[0] for r in got] == seconds
    assert [r[1] for r in got][:2] == seconds[1:]


def test_short_zone_ids_are_accepted(spark):
    ids = set(cal.valid_zone_ids(spark))
    assert {"EST", "MST", "HST", "America/Denver"} <= ids and not {"Mars/Olympus_Mons", " UTC"} & ids


def test_requests_in_a_repeated_local_hour_on_a_driver_outside_utc(spark, monkeypatch):
    minutes = [f"2023-11-05T0{h}:{m:02}:00Z" for h in (5, 6) for m in range(0, 60, 10)]
    partials = instants(spark, minutes).select(
        F.lit("a.count").alias("name"), F.col("at").alias("interval_ts"), F.lit(1.0).alias("value")
    )
    asked = spark.sql(
        "select 1L request_id, 'a.count' name, timestamp'2023-11-05T05:00:00Z' start_ts,"
        " timestamp'2023-11-05T05:40:00Z' end_ts, 'UTC' time_zone, 'GRAN_DAY' granularity,"
        " 'AGG_NONE' aggregate_function, false no_cache, timestamp'2024-01-01T00:00:00Z' requested_at"
    )
    monkeypatch.setitem(os.environ, "TZ", "America/New_York")
    time.tzset()
    try:
        found = Q.answer_series_requests(spark, asked, partials).collect()
    finally:
        monkeypatch.undo()
        time.tzset()
    assert [r.value for r in found] == [5.0]


def test_evolution_sees_columns_added_later_and_inside_arrays(spark, workdir):
    path = f"{workdir}/evolving"
    first = spark.sql("select 1 id, array(named_struct('key', 'a')) attributes")
    second = spark.sql("select 2 id, array(named_struct('key', 'a', 'note', 'n')) attributes, 'x' added")
    third = spark.sql("select 3 id, array(named_struct('key', 'a', 'note', 'n')) attributes, 5 added")
    tables.append_evolving(spark, first, path, "1")
    tables.append_evolving(spark, second, path, "2")
    with pytest.raises(tables.SchemaChangeRefused, match="added"):
        tables.append_evolving(spark, third, path, "3")
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == [1, 2]
