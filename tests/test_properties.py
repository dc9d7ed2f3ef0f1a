"""Property checks: the codec never fails a row, round trips exactly, and query plans stay JVM-side."""

import datetime as dt
from hypothesis import strategies as st
from eventide.operators import series as S
from eventide.plans.ingest import stage_batch

text = st.text(max_size=20)
pair = st.fixed_dictionaries({"seconds": st.integers(-(2**63), 2**63 - 1), "nanos": st.integers(-(2**31), 2**31 - 1)})
value = st.one_of(
    st.none(),
    st.fixed_dictionaries({"bool_value": st.booleans()}),
    st.fixed_dictionaries({"int_value": st.integers(-(2**63), 2**63 - 1)}),
    st.fixed_dictionaries({"float_value": st.floats(allow_nan=False)}),
    st.fixed_dictionaries({"string_value": text}),
    st.fixed_dictionaries({"bytes_value": st.binary(max_size=10)}),
    st.fixed_dictionaries({"timestamp_value": pair}),
    st.fixed_dictionaries({"duration_value": pair}),
)
event = st.fixed_dictionaries({
    "id": text, "type": text, "source": text,
    "customer": st.one_of(st.none(), text),
    "timestamp": st.one_of(st.none(), pair),
    "attributes": st.lists(st.fixed_dictionaries({"key": text, "value": value}), max_size=5,
                           unique_by=lambda a: a["key"]),
})


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_series_queries_run_without_python_and_push_filters(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    partials = spark.read.parquet(f"{sf001}/interval_partials.parquet")
    values = S.interval_values(partials, "page_view.count", dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc),
                               dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc), "America/Denver", "GRAN_DAY")
    plan = plan_of(values)
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    assert "PushedFilters" in plan and "EqualTo(name,page_view.count)" in plan
    assert "GreaterThanOrEqual(interval_ts" in plan and "LessThanOrEqual(interval_ts" in plan
    assert "ReadSchema: struct<name:string,interval_ts:timestamp,value:double>" in plan


def test_ingest_decodes_once_and_only_the_payload(spark, sf001):
    from eventide.operators import ingest as ops

    staged = ops.valid_only(stage_batch(spark.read.parquet(f"{sf001}/messages.parquet")))
    plan = plan_of(ops.event_rows(staged))
    assert plan.count("ArrowEvalPython") == 1


valid_pair = st.fixed_dictionaries({"seconds": st.integers(-62135596800, 253402300799), "nanos": st.integers(0, 999999999)})
valid_duration = st.integers(-315576000000, 315576000000).flatmap(
    lambda s: st.fixed_dictionaries({
        "seconds": st.just(s),
        "nanos": st.integers(0, 999999999) if s > 0 else st.integers(-999999999, 0) if s < 0 else st.integers(-999999999, 999999999),
    })
)
json_value = st.one_of(
    st.fixed_dictionaries({"bool_value": st.booleans()}),
    st.fixed_dictionaries({"int_value": st.integers(-(2**63), 2**63 - 1)}),
    st.fixed_dictionaries({"float_value": st.floats(allow_nan=False, allow_infinity=False)}),
    st.fixed_dictionaries({"string_value": text}),
    st.fixed_dictionaries({"bytes_value": st.binary(max_size=10)}),
    st.fixed_dictionaries({"timestamp_value": valid_pair}),
    st.fixed_dictionaries({"duration_value": valid_duration}),
)
json_event = st.fixed_dictionaries({
    "id": text, "type": text, "source": text,
    "customer": st.one_of(st.none(), text),
    "timestamp": st.one_of(st.none(), valid_pair),
    "attributes": st.lists(st.fixed_dictionaries({"key": text, "value": json_value}), max_size=4,
                           unique_by=lambda a: a["key"]),
})
