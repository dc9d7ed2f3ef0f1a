"""Kafka records map to messages and back (the mapping only; no broker is involved)."""

import datetime as dt

from eventide.sources.kafka import from_kafka_frame, to_kafka_frame

KAFKA_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, "
    "headers array<struct<key:string,value:binary>>"
)


def test_records_become_messages_and_back(spark):
    t = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    records = spark.createDataFrame(
        [
            (b"e1", b"payload", "events", 3, 17, t, [("event.id", b"e1"), ("trace", b"a"), ("trace", b"b")]),
            (None, b"", "events", 0, 1, t, None),
        ],
        KAFKA_SCHEMA,
    )
    msgs = {r["message_id"]: r for r in from_kafka_frame(records).collect()}
    assert set(msgs) == {"events-3-17", "events-0-1"}
    assert msgs["events-3-17"]["headers"] == {"event.id": "e1", "trace": "b"}
    assert msgs["events-0-1"]["headers"] == {}
    assert bytes(msgs["events-3-17"]["data"]) == b"payload"
    back = to_kafka_frame(from_kafka_frame(records)).where("key is not null").first()
    assert bytes(back["key"]) == b"e1" and bytes(back["value"]) == b"payload"
    assert sorted((h["key"], bytes(h["value"])) for h in back["headers"]) == [("event.id", b"e1"), ("trace", b"b")]
