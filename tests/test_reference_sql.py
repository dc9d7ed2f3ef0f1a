"""Jobs whose result plain SQL can state, compared with DuckDB over the same tables."""

import datetime as dt
import decimal
import math
import os

import duckdb
import pytest
from pyspark.sql import Row

from eventide.plans import on_tables as Q

TABLES = ["messages", "stored_events", "dead_letters", "outbox", "rollup_rules", "interval_partials", "series_requests"]

CASES = [
    ("event_type_tables", Q.EVENT_TYPE_TABLES_SQL),
    ("daily_value_changes", Q.DAILY_VALUE_CHANGES_SQL),
    ("read_messages", Q.READ_MESSAGES_SQL),
    ("dead_letter_summary", Q.DEAD_LETTER_SUMMARY_SQL),
    ("scan_events", Q.SCAN_EVENTS_SQL),
    ("scan_dead_letters", Q.SCAN_DEAD_LETTERS_SQL),
    ("expire_events", Q.EXPIRE_EVENTS_SQL),
    ("expire_dead_letters", Q.EXPIRE_DEAD_LETTERS_SQL),
    ("read_intervals_as_of", Q.READ_INTERVALS_AS_OF_SQL),
    ("normalize_rollup_rules", Q.NORMALIZE_ROLLUP_RULES_SQL),
    ("select_series", Q.SELECT_SERIES_SQL),
    ("merge_partials", Q.MERGE_PARTIALS_SQL),
    ("interval_values", Q.INTERVAL_VALUES_SQL),
    ("interval_values_reaggregated", Q.INTERVAL_VALUES_REAGGREGATED_SQL),
    ("list_series", Q.LIST_SERIES_SQL),
    ("daily_peak_minute", Q.DAILY_PEAK_MINUTE_SQL),
    ("series_freshness", Q.SERIES_FRESHNESS_SQL),
    ("rule_coverage", Q.RULE_COVERAGE_SQL),
    ("compact_interval_store", Q.COMPACT_INTERVAL_STORE_SQL),
    ("active_customers", Q.ACTIVE_CUSTOMERS_SQL),
    ("customer_retention", Q.CUSTOMER_RETENTION_SQL),
    ("series_catalogue", Q.SERIES_CATALOGUE_SQL),
]


def norm(x):
    """A hashable, comparable form: UTC-naive datetimes, bytes, rounded floats, sorted maps."""
    if isinstance(x, Row):
        return tuple(sorted((k, norm(v)) for k, v in x.asDict().items()))
    if isinstance(x, dict):
        if set(x) == {"key", "value"} and isinstance(x["key"], list):
            x = dict(zip(x["key"], x["value"]))
        return tuple(sorted((k, norm(v)) for k, v in x.items()))
    if isinstance(x, (list, tuple)):
        return tuple(norm(v) for v in x)
    if isinstance(x, dt.datetime):
        return x.astimezone(dt.timezone.utc).replace(tzinfo=None) if x.tzinfo else x
    if isinstance(x, (bytes, bytearray, memoryview)):
        return bytes(x)
    if isinstance(x, decimal.Decimal):
        x = float(x)
    if isinstance(x, float):
        return "NaN" if math.isnan(x) else float(f"{x:.10g}")
    return x


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, 'sf0.01', t)}.parquet')")
    return con


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, duck, name, sql):
    df = getattr(Q, name)(spark, sf001)
    got = sorted((norm(tuple(r)) for r in df.collect()), key=repr)
    want = sorted((norm(tuple(r)) for r in duck.execute(sql).fetchall()), key=repr)
    assert len(got) == len(want)
    assert got == want
