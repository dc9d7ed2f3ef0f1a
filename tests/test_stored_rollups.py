"""Rollups computed from the stored event table: the backfill and the audit of the interval store."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventide.plans import reports
from eventide.plans.rollup import backfill_rollups_from_table
from eventide.schemas import EVENT_ROW, ROLLUP_RULE

AT = dt.datetime(2024, 3, 1, 10, 5, 30, tzinfo=dt.timezone.utc)
MINUTE = AT.replace(second=0)


def attribute(key, number):
    return (key, None, None, number, None, None, None, None)


@pytest.fixture(scope="module")
def stored(spark):
    """Two rows share the id '2'; the one with a customer counts."""
    return spark.createDataFrame(
        [
            ("1", "x", "web", None, AT, [attribute("n", 2.0)]),
            ("2", "x", "web", None, AT, [attribute("n", 9.0)]),
            ("2", "x", "web", "c", AT, [attribute("n", 3.0)]),
            ("3", "x", "web", None, AT + dt.timedelta(days=1), [attribute("n", float("nan"))]),
        ],
        EVENT_ROW,
    )


@pytest.fixture(scope="module")
def rules(spark):
    return spark.createDataFrame([("x", "min", "n"), ("x", "min", "n")], ROLLUP_RULE)


def test_backfill_counts_each_id_once_in_range(spark, stored, rules):
    found = backfill_rollups_from_table(spark, stored, rules, AT, AT)
    assert {(r["name"], r["value"]) for r in found.collect()} == {
        ("x.count", 1.0), ("x.n.min", 2.0), ("x.c.count", 1.0), ("x.c.n.min", 3.0)
    }
    only = backfill_rollups_from_table(spark, stored, rules, AT, AT, series=F.col("name").endswith(".n.min"))
    assert {r["name"] for r in only.collect()} == {"x.n.min", "x.c.n.min"}


def test_audit_finds_missing_extra_and_different_values(spark, stored, rules):
    nan, next_day = float("nan"), MINUTE + dt.timedelta(days=1)
    partials = spark.createDataFrame(
        [("x.count", MINUTE, 0.5), ("x.count", MINUTE, 0.5000001), ("x.n.min", MINUTE, nan), ("x.c.n.min", MINUTE, float("inf")),
         ("x.n.min", next_day, nan), ("X.count", MINUTE, 1.0)],
        "name string, interval_ts timestamp, value double",
    )
    found = {(r["name"], r["day"].day): r["status"] for r in reports.audit_rollups(stored, rules, partials).collect()}
    assert found == {
        ("x.count", 1): "equal", ("x.n.min", 1): "different", ("x.c.n.min", 1): "different", ("x.c.count", 1): "missing",
        ("x.n.min", 2): "equal", ("x.count", 2): "missing", ("X.count", 1): "extra",
    }
