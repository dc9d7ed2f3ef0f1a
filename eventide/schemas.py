"""Table and column schemas of the event pipeline.

``MESSAGE``      a bus message: id, arrival time, string headers and the payload bytes
``RAW_EVENT``    a decoded event with every timestamp and duration still a (seconds, nanos) pair,
                 so validation can see out-of-range values; attributes keep wire order
``EVENT``        an event with a map of typed attribute values (times as timestamps, durations as us)
``EVENT_ROW``    the stored event table: attributes as an ordered array of typed columns
``DEAD_LETTER``  an invalid message kept with its reason
``ROLLUP_RULE``  which attribute of which event type is rolled up with which function
``INTERVAL``     one partial per-minute aggregate in the interval store
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Header names written on bus messages.
HEADER_ID = "event.id"
HEADER_TIMESTAMP = "event.timestamp"
HEADER_TYPE = "event.type"
HEADER_SOURCE = "event.source"
HEADER_CUSTOMER = "event.customer"

MESSAGE = StructType(
    [
        StructField("message_id", StringType()),
        StructField("publish_time", TimestampType()),
        StructField("headers", MapType(StringType(), StringType())),
        StructField("data", BinaryType()),
    ]
)

SECONDS_NANOS = StructType([StructField("seconds", LongType()), StructField("nanos", IntegerType())])

RAW_VALUE = StructType(
    [
        StructField("bool_value", BooleanType()),
        StructField("int_value", LongType()),
        StructField("float_value", DoubleType()),
        StructField("string_value", StringType()),
        StructField("bytes_value", BinaryType()),
        StructField("timestamp_value", SECONDS_NANOS),
        StructField("duration_value", SECONDS_NANOS),
    ]
)

RAW_ATTRIBUTE = StructType([StructField("key", StringType()), StructField("value", RAW_VALUE)])

RAW_EVENT = StructType(
    [
        StructField("id", StringType()),
        StructField("type", StringType()),
        StructField("source", StringType()),
        StructField("customer", StringType()),
        StructField("timestamp", SECONDS_NANOS),
        StructField("attributes", ArrayType(RAW_ATTRIBUTE)),
    ]
)

DECODED = StructType([StructField("format", StringType()), StructField("event", RAW_EVENT)])

VALUE_FIELDS = [
    "bool_value",
    "int_value",
    "float_value",
    "string_value",
    "bytes_value",
    "timestamp_value",
    "duration_value",
]

VALUE = StructType(
    [
        StructField("bool_value", BooleanType()),
        StructField("int_value", LongType()),
        StructField("float_value", DoubleType()),
        StructField("string_value", StringType()),
        StructField("bytes_value", BinaryType()),
        StructField("timestamp_value", TimestampType()),
        StructField("duration_value", LongType()),
    ]
)

EVENT = StructType(
    [
        StructField("id", StringType()),
        StructField("type", StringType()),
        StructField("source", StringType()),
        StructField("customer", StringType()),
        StructField("timestamp", TimestampType()),
        StructField("attributes", MapType(StringType(), VALUE)),
    ]
)

ATTRIBUTE_ROW = StructType([StructField("key", StringType())] + list(VALUE.fields))

EVENT_ROW = StructType(
    [
        StructField("id", StringType()),
        StructField("type", StringType()),
        StructField("source", StringType()),
        StructField("customer", StringType()),
        StructField("timestamp", TimestampType()),
        StructField("attributes", ArrayType(ATTRIBUTE_ROW)),
    ]
)

DEAD_LETTER = StructType(
    [
        StructField("message_id", StringType()),
        StructField("message_data", BinaryType()),
        StructField(
            "message_attributes",
            ArrayType(StructType([StructField("key", StringType()), StructField("value", StringType())])),
        ),
        StructField("received_at", TimestampType()),
        StructField("error", StringType()),
        StructField("event", StringType()),
    ]
)

ROLLUP_RULE = StructType(
    [
        StructField("event_type", StringType()),
        StructField("func", StringType()),
        StructField("attribute", StringType()),
    ]
)

INTERVAL = StructType(
    [
        StructField("name", StringType()),
        StructField("interval_ts", TimestampType()),
        StructField("insert_id", LongType()),
        StructField("value", DoubleType()),
        StructField("insert_ts", TimestampType()),
    ]
)

EVENT_ROW_COLUMNS = [f.name for f in EVENT_ROW.fields]
DEAD_LETTER_COLUMNS = [f.name for f in DEAD_LETTER.fields]
MESSAGE_COLUMNS = [f.name for f in MESSAGE.fields]
INTERVAL_COLUMNS = [f.name for f in INTERVAL.fields]
