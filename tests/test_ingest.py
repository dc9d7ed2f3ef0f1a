"""Decoding, validation, routing, dead letters, stored rows and republishing."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from eventide.operators import ingest as ops
from eventide.schemas import MESSAGE

UTC = dt.timezone.utc
T = {"seconds": 1234567, "nanos": 0}


def event(**fields):
    base = {"id": "", "type": "", "source": "", "customer": None, "timestamp": None, "attributes": []}
    base.update(fields)
    return base


def base_event(**fields):
    return event(id="id", type="click", source="mobile", **fields)


def msg(spark, rows):
    """rows: (message_id, headers dict, payload bytes, publish second)."""
    data = [(mid, dt.datetime.fromtimestamp(sec, UTC), headers, payload) for mid, headers, payload, sec in rows]
    return spark.createDataFrame(data, MESSAGE)


def validate(spark, payload, headers=None):
    df = msg(spark, [("12345", headers if headers is not None else {"event.id": "id"}, payload, 12345678)])
    return ops.validate_events(ops.decode_messages(df)).select("format", "error").first()


JSON_EVENT = (
    b'{"id": "id", "type": "click", "source": "mobile", "timestamp": "1970-01-15T06:56:07Z",'
    b' "attributes": {"bool": {"boolValue": true}}}'
)


def test_json_decodes_as_json(spark):
    assert validate(spark, JSON_EVENT)["format"] == "json"


def test_timestamp_and_duration_values_encode_as_seconds_and_nanos(spark):
    df = spark.createDataFrame([(1603937188123000, 20000123000)], "ts long, dur long")
    out = df.select(
        ops.C.timestamp_to_pair(F.timestamp_micros("ts")).alias("t"), ops.C.micros_to_duration_pair(F.col("dur")).alias("d")
    ).first()
    assert (out["t"]["seconds"], out["t"]["nanos"]) == (1603937188, 123000000)
    assert (out["d"]["seconds"], out["d"]["nanos"]) == (20000, 123000000)


def test_routes_partition_the_kept_messages(spark, sf001):
    from eventide.plans.ingest import stage_batch

    staged = stage_batch(spark.read.parquet(f"{sf001}/messages.parquet"))
    routed = ops.route_messages(staged).groupBy("route").count().collect()
    counts = {r["route"]: r["count"] for r in routed}
    kept = staged.count()
    assert counts["valid"] + counts["invalid"] == kept
    assert staged.select("message_id").distinct().count() == kept


def test_filter_messages_is_exact(spark):
    rows = [("1", {"event.id": "a", "event.type": "checkout"}, b"", 1),
            ("2", {"event.id": "b", "event.type": "Checkout"}, b"", 1),
            ("3", {"event.id": "c", "event.type": "checkout "}, b"", 1),
            ("4", {"event.id": "d"}, b"", 1)]
    out = [r["event_id"] for r in ops.filter_messages(msg(spark, rows), "event.type", "checkout").collect()]
    assert out == ["a"]


def test_numeric_attribute_and_series_name(spark):
    from eventide.functions import columns as C

    df = spark.createDataFrame(
        [({"i": (None, 3, None, None, None, None, None), "d": (None, None, None, None, None, None, 1500),
           "s": (None, None, None, "7", None, None, None)}, "t", "")],
        "attributes map<string, struct<bool_value:boolean,int_value:bigint,float_value:double,string_value:string,"
        "bytes_value:binary,timestamp_value:timestamp,duration_value:bigint>>, type string, customer string",
    )
    r = df.select(
        C.numeric_attribute("attributes", "i").alias("i"), C.numeric_attribute("attributes", "d").alias("d"),
        C.numeric_attribute("attributes", "s").alias("s"), C.numeric_attribute("attributes", "nope").alias("n"),
        C.series_name("type", "customer").alias("c"), C.series_name("type", F.lit(None), F.lit("a"), "max").alias("m"),
    ).first()
    assert (r["i"], r["d"], r["s"], r["n"], r["c"], r["m"]) == (3.0, 1500.0, None, None, "t..count", "t.a.max")


def test_attribute_value_sets_exactly_one_field(spark):
    from eventide.functions import columns as C

    df = spark.createDataFrame([(True, 7, 1.5, "s", bytearray(b"b"), dt.datetime(2020, 1, 1), 20)],
                               "b boolean, i long, f double, s string, y binary, t timestamp, d long")
    kinds = {"b": "bool", "i": "int", "f": "float", "s": "string", "y": "bytes", "t": "timestamp", "d": "duration"}
    row = df.select(*[C.attribute_value(F.col(c), k).alias(c) for c, k in kinds.items()]).first()
    for c, k in kinds.items():
        set_fields = [name for name, v in row[c].asDict().items() if v is not None]
        assert set_fields == [f"{k}_value"]
    with pytest.raises(ValueError):
        C.attribute_value(F.col("b"), "decimal")
