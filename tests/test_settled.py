"""The store of settled buckets: daily upkeep equals building it anew, and covered requests need no partial rows."""

import datetime as dt
import os

from pyspark.sql import functions as F

from eventide.functions import calendar as cal
from eventide.plans import settled
from eventide.schemas import INTERVAL

UTC = dt.timezone.utc
NOW = dt.datetime(2024, 4, 1, tzinfo=UTC)
KINDS = {"granularities": cal.GRANULARITIES, "functions": ("AGG_NONE", "AGG_AVG"), "zones": ("UTC", "America/Denver")}


def rows_of(spark, path):
    rows = settled.read_settled(spark, path).collect()
    return {tuple(r)[:5]: (repr(round(r["value"], 6)), r["read_timestamp"]) for r in rows}


def test_daily_upkeep_equals_building_anew(spark, data_dir, workdir):
    partials = spark.read.parquet(f"{data_dir}/sf0.001/interval_partials.parquet")
    for days in (60, 59, 45, 0):
        settled.update_settled(spark, partials, f"{workdir}/kept", NOW - dt.timedelta(days=days), **KINDS)
    settled.update_settled(spark, partials, f"{workdir}/anew", NOW, **KINDS)
    assert rows_of(spark, f"{workdir}/kept") == rows_of(spark, f"{workdir}/anew")
    settled.update_settled(spark, partials, f"{workdir}/kept", NOW, rebuild=True, **KINDS)
    assert rows_of(spark, f"{workdir}/kept") == rows_of(spark, f"{workdir}/anew")


def test_a_run_adds_only_what_is_new_or_changed(spark, workdir):
    minute = lambda day, hour=12: dt.datetime(2024, 2, day, hour, tzinfo=UTC)
    rows = [(f"s{i}.count", minute(day), 1, 1.0, minute(day)) for i in range(20) for day in range(1, 20)]
    late = [("s3.count", minute(5, 13), 2, 10.0, NOW - dt.timedelta(hours=5))]
    partials = spark.createDataFrame(rows, INTERVAL)
    more = partials.unionByName(spark.createDataFrame(late, INTERVAL))
    kinds = {"zones": ("UTC",), "granularities": ("GRAN_DAY", "GRAN_MONTH"), "functions": ("AGG_NONE",)}
    settled.update_settled(spark, partials, workdir, NOW - dt.timedelta(days=1), **kinds)
    state = settled.update_settled(spark, more, workdir, NOW, **kinds)
    added = spark.read.parquet(f"{workdir}/buckets").where(F.col("run") == state.read)
    assert {(r["name"], r["granularity"], r["value"]) for r in added.collect()} == {("s3.count", "GRAN_DAY", 11.0), ("s3.count", "GRAN_MONTH", 29.0)}
    assert settled.update_settled(spark, more, workdir, NOW, **kinds) == state


def test_a_bucket_is_stored_once_for_all_functions(spark, workdir):
    at = dt.datetime(2024, 2, 5, 12, tzinfo=UTC)
    partials = spark.createDataFrame([("x.max", at + dt.timedelta(minutes=i), i, float(i), at) for i in range(4)], INTERVAL)
    settled.update_settled(spark, partials, workdir, NOW, zones=("UTC",), granularities=("GRAN_MINUTE", "GRAN_DAY"), functions=cal.AGG_FUNCTIONS)
    assert spark.read.parquet(f"{workdir}/buckets").count() == 4 + 1
    days = settled.read_settled(spark, workdir).where("granularity = 'GRAN_DAY'").collect()
    assert {r["function"]: r["value"] for r in days} == {"AGG_NONE": 3.0, "AGG_SUM": 6.0, "AGG_MAX": 3.0, "AGG_MIN": 0.0, "AGG_AVG": 1.5}


def test_a_covered_request_reads_no_partial_rows(spark, workdir):
    at = dt.datetime(2024, 2, 5, 12, tzinfo=UTC)
    spark.createDataFrame([("x", at + dt.timedelta(days=i), 1, 1.0, at) for i in range(5)], INTERVAL).write.parquet(f"{workdir}/partials")
    partials = spark.read.parquet(f"{workdir}/partials")
    settled.update_settled(spark, partials, f"{workdir}/store", NOW)

    def ask(start, end, granularity="GRAN_DAY"):
        row = (1, "x", start, end, None, granularity, None, False, NOW)
        request = spark.createDataFrame([row], "request_id long, name string, start_ts timestamp, end_ts timestamp, time_zone string, "
                                        "granularity string, aggregate_function string, no_cache boolean, requested_at timestamp")
        found = settled.answers_with_settled(spark, request, partials, f"{workdir}/store")
        read = any(os.path.basename(os.path.dirname(f)) == "partials" for f in found.inputFiles())
        return {r["bucket_start"].day: r["value"] for r in found.collect()}, read

    day = lambda d, *rest: dt.datetime(2024, 2, d, *rest, tzinfo=UTC)
    assert ask(day(6), day(8, 23, 59, 59, 999999)) == ({6: 1.0, 7: 1.0, 8: 1.0}, False)
    assert ask(day(6), day(8, 11)) == ({6: 1.0, 7: 1.0}, True)
    assert ask(day(6, 13), day(8, 12)) == ({7: 1.0, 8: 1.0}, True)
    assert ask(day(6), day(8), "GRAN_HOUR") == ({6: 1.0, 7: 1.0}, True)
