"""Ingest operators: deduplicate, decode, validate and route bus messages.

Every function takes and returns a DataFrame. Only ``decode_messages`` and the encoders run Python
(the payload codec, Arrow-batched); the rest are built-in expressions inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions import columns as C
from eventide.functions.codec import decode_event, encode_event_column
from eventide.schemas import (
    HEADER_CUSTOMER,
    HEADER_ID,
    HEADER_SOURCE,
    HEADER_TIMESTAMP,
    HEADER_TYPE,
    MESSAGE_COLUMNS,
)

# Validation errors, in rule order; readers of the dead-letter table match on these exact texts.
ERR_INVALID_PROTOBUF = "invalid protobuf"
ERR_BLANK_ID = "blank event id"
ERR_ID_MISMATCH = "event id/attribute mismatch"
ERR_BLANK_TYPE = "blank event type"
ERR_BLANK_SOURCE = "blank event source"
ERR_BAD_TIMESTAMP = "invalid event timestamp"
ERR_NO_ATTRIBUTES = "no event attributes"
ERR_BLANK_KEY = "blank attribute key"
ERR_BLANK_VALUE = "blank value for attribute "
ERR_BAD_TIMESTAMP_VALUE = "invalid timestamp value for attribute "
ERR_BAD_DURATION_VALUE = "invalid duration value for attribute "


def header(name: str, headers: str = "headers") -> Column:
    """The value of one header (exact, case-sensitive name), null when absent."""
    return F.try_element_at(F.col(headers), F.lit(name))


def dedup_key() -> Column:
    """The 'event.id' header when present and non-empty, else the bus message id."""
    h = header(HEADER_ID)
    return F.when(h.isNotNull() & (h != ""), h).otherwise(F.col("message_id"))


def dedup_messages(messages: DataFrame) -> DataFrame:
    """Drop redeliveries and resends: per dedup key keep the earliest publish_time, then the smallest
    message_id. One hash-partitioned aggregate with map-side combining, so a key holding a large share
    of all rows collapses before the shuffle instead of landing whole in one task."""
    order = F.struct("publish_time", "message_id")
    return (
        messages.groupBy(dedup_key().alias("_dedup_key"))
        .agg(F.min_by(F.struct(*MESSAGE_COLUMNS), order).alias("_kept"))
        .select("_kept.*")
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add ``format`` ('binary', 'json' or null) and ``event`` (raw event, null when not decodable)."""
    decoded = messages.withColumn("_decoded", decode_event(F.col("data")))
    return decoded.select(
        *[c for c in messages.columns], F.col("_decoded.format").alias("format"), F.col("_decoded.event").alias("event")
    )


def _attribute_error(a: Column) -> Column:
    key = a["key"]
    v = a["value"]
    return (
        F.when(C.is_blank(key), F.lit(ERR_BLANK_KEY))
        .when(v.isNull(), F.concat(F.lit(ERR_BLANK_VALUE), key))
        .when(
            v["timestamp_value"].isNotNull() & ~C.is_valid_timestamp(v["timestamp_value"]),
            F.concat(F.lit(ERR_BAD_TIMESTAMP_VALUE), key),
        )
        .when(
            v["duration_value"].isNotNull() & ~C.is_valid_duration(v["duration_value"]),
            F.concat(F.lit(ERR_BAD_DURATION_VALUE), key),
        )
    )


def validation_error(event: str = "event", headers: str = "headers") -> Column:
    """The first validation rule a decoded message breaks, as its error text; null when valid."""
    e = F.col(event)
    first_bad_attribute = F.try_element_at(
        F.filter(F.transform(e["attributes"], _attribute_error), lambda x: x.isNotNull()), F.lit(1)
    )
    return (
        F.when(e.isNull(), F.lit(ERR_INVALID_PROTOBUF))
        .when(C.is_blank(e["id"]), F.lit(ERR_BLANK_ID))
        .when(~header(HEADER_ID, headers).eqNullSafe(e["id"]), F.lit(ERR_ID_MISMATCH))
        .when(C.is_blank(e["type"]), F.lit(ERR_BLANK_TYPE))
        .when(C.is_blank(e["source"]), F.lit(ERR_BLANK_SOURCE))
        .when(~C.is_valid_timestamp(e["timestamp"]), F.lit(ERR_BAD_TIMESTAMP))
        .when(F.coalesce(F.size(e["attributes"]), F.lit(0)) <= 0, F.lit(ERR_NO_ATTRIBUTES))
        .otherwise(first_bad_attribute)
    )


def validate_events(decoded: DataFrame) -> DataFrame:
    """Add ``error``: the first broken rule of the ordered rule list, or null for a valid event."""
    return decoded.withColumn("error", validation_error())


def route_messages(validated: DataFrame) -> DataFrame:
    """Label each validated message with its one route, 'valid' or 'invalid'."""
    return validated.withColumn("route", F.when(F.col("error").isNull(), "valid").otherwise("invalid"))


def valid_only(validated: DataFrame) -> DataFrame:
    """Validated messages that broke no rule."""
    return validated.where(F.col("error").isNull())


def invalid_only(validated: DataFrame) -> DataFrame:
    """Validated messages that broke a rule."""
    return validated.where(F.col("error").isNotNull())


def _instant(value) -> Column:
    if isinstance(value, Column):
        return value
    if value is None:
        return F.current_timestamp()
    if isinstance(value, str):
        return F.lit(value).cast("timestamp")
    if isinstance(value, dt.datetime) and value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value).cast("timestamp")


def dead_letter_rows(validated: DataFrame, received_at=None) -> DataFrame:
    """Invalid messages as dead-letter rows: id, bytes, headers as key/value pairs, receive time,
    error and a one-line text form of the decoded event (null when nothing was decoded)."""
    return invalid_only(validated).select(
        F.col("message_id"),
        F.col("data").alias("message_data"),
        F.transform(F.map_entries("headers"), lambda e: F.struct(e["key"].alias("key"), e["value"].alias("value"))).alias(
            "message_attributes"
        ),
        _instant(received_at).alias("received_at"),
        F.col("error"),
        C.raw_event_text(F.col("event")).alias("event"),
    )


def _stored_attributes(attributes: Column) -> Column:
    def row(a: Column) -> Column:
        v = a["value"]
        return F.struct(
            a["key"].alias("key"),
            v["bool_value"].alias("bool_value"),
            v["int_value"].alias("int_value"),
            v["float_value"].alias("float_value"),
            v["string_value"].alias("string_value"),
            v["bytes_value"].alias("bytes_value"),
            C.pair_to_timestamp(v["timestamp_value"]).alias("timestamp_value"),
            F.when(C.is_valid_duration(v["duration_value"]), C.pair_to_micros(v["duration_value"])).alias("duration_value"),
        )

    return F.transform(attributes, row)


def event_rows(valid: DataFrame, event: str = "event", keep: list[str] | None = None) -> DataFrame:
    """Valid events as stored-table rows: attributes as an ordered array with one typed column set,
    times as microsecond timestamps, durations as microseconds, absent customer as null. ``keep`` names
    columns to carry along."""
    e = F.col(event)
    return valid.select(
        *(keep or []),
        e["id"].alias("id"),
        e["type"].alias("type"),
        e["source"].alias("source"),
        e["customer"].alias("customer"),
        C.pair_to_timestamp(e["timestamp"]).alias("timestamp"),
        _stored_attributes(e["attributes"]).alias("attributes"),
    )


def event_columns(event: str = "event") -> list[Column]:
    """The EVENT form of a raw event: attributes as a map of stored values."""
    e = F.col(event)
    return [
        e["id"].alias("id"),
        e["type"].alias("type"),
        e["source"].alias("source"),
        e["customer"].alias("customer"),
        C.pair_to_timestamp(e["timestamp"]).alias("timestamp"),
        F.map_from_entries(
            F.transform(e["attributes"], lambda a: F.struct(a["key"].alias("key"), C.raw_to_value(a["value"]).alias("value")))
        ).alias("attributes"),
    ]


def republish_headers(event: str = "event") -> Column:
    """id, type, source and timestamp headers, plus the customer header only when a customer is set."""
    e = F.col(event)
    return F.map_filter(
        F.create_map(
            F.lit(HEADER_ID), e["id"],
            F.lit(HEADER_TYPE), e["type"],
            F.lit(HEADER_SOURCE), e["source"],
            F.lit(HEADER_TIMESTAMP), C.rfc3339(e["timestamp"]),
            F.lit(HEADER_CUSTOMER), e["customer"],
        ),
        lambda k, v: v.isNotNull(),
    )


def republish_messages(valid: DataFrame, event: str = "event") -> DataFrame:
    """Re-encode valid events (binary and JSON input alike) as binary messages with routing headers."""
    e = F.col(event)
    return valid.select(
        e["id"].alias("event_id"),
        republish_headers(event).alias("headers"),
        encode_event_column(e).alias("data"),
    )


def filter_messages(messages: DataFrame, key: str = HEADER_TYPE, value: str = "checkout") -> DataFrame:
    """Messages whose header ``key`` equals ``value`` exactly, selected without decoding payloads."""
    return messages.where(header(key) == F.lit(value)).select(
        header(HEADER_ID).alias("event_id"), F.col("headers"), F.col("data")
    )


def stamp_events(events: DataFrame, source: str = "publisher", now=None, id_column: Column | None = None) -> DataFrame:
    """Overwrite id (a new random UUID unless ``id_column`` is given), timestamp (``now`` truncated to
    the millisecond) and source before publication; everything else is kept."""
    return events.withColumns(
        {
            "id": id_column if id_column is not None else F.expr("uuid()"),
            "source": F.lit(source),
            "timestamp": F.date_trunc("millisecond", _instant(now)),
        }
    )


def raw_event_struct(
    id_: Column, type_: Column, source: Column, customer: Column, timestamp: Column, attributes: Column
) -> Column:
    """The raw event struct the encoder takes, built from EVENT-form columns (attribute map)."""
    return F.struct(
        id_.alias("id"),
        type_.alias("type"),
        source.alias("source"),
        customer.alias("customer"),
        C.timestamp_to_pair(timestamp).alias("timestamp"),
        F.transform(
            F.map_entries(attributes), lambda e: F.struct(e["key"].alias("key"), C.value_to_raw(e["value"]).alias("value"))
        ).alias("attributes"),
    )


def encode_messages(events: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Serialise EVENT-form rows into binary messages with event.id and event.timestamp headers."""
    raw = raw_event_struct(
        F.col("id"), F.col("type"), F.col("source"), F.col("customer"), F.col("timestamp"), F.col("attributes")
    )
    return events.select(
        *[F.col(c) for c in (keep or [])],
        F.create_map(
            F.lit(HEADER_ID), F.col("id"),
            F.lit(HEADER_TIMESTAMP), C.rfc3339(C.timestamp_to_pair(F.col("timestamp"))),
        ).alias("headers"),
        encode_event_column(raw).alias("data"),
    )
