"""Column expressions shared by the operators. All are built-in Spark expressions (no Python)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventide.schemas import VALUE_FIELDS

# Range of a valid protobuf Timestamp: 0001-01-01T00:00:00Z to 9999-12-31T23:59:59Z, in seconds.
MIN_TIMESTAMP_SECONDS = -62135596800
MAX_TIMESTAMP_SECONDS = 253402300799
# Range of a valid protobuf Duration: +-10,000 years in seconds, nanos within one second.
MAX_DURATION_SECONDS = 315576000000
MAX_NANOS = 999999999

MICROS = 1_000_000


def col_(c) -> Column:
    """A column, given either a column or a column name."""
    return F.col(c) if isinstance(c, str) else c


def is_blank(c) -> Column:
    """Empty or only whitespace, with Java's notion of whitespace (tabs and newlines included)."""
    return col_(c).rlike(r"^\p{javaWhitespace}*\z")


def is_valid_timestamp(pair) -> Column:
    """A (seconds, nanos) pair that is a representable protobuf Timestamp; null pairs are invalid."""
    p = col_(pair)
    return F.coalesce(
        p["seconds"].between(MIN_TIMESTAMP_SECONDS, MAX_TIMESTAMP_SECONDS) & p["nanos"].between(0, MAX_NANOS),
        F.lit(False),
    )


def is_valid_duration(pair) -> Column:
    """A (seconds, nanos) pair within the protobuf Duration range whose parts do not differ in sign."""
    p = col_(pair)
    s, n = p["seconds"], p["nanos"]
    return F.coalesce(
        s.between(-MAX_DURATION_SECONDS, MAX_DURATION_SECONDS)
        & n.between(-MAX_NANOS, MAX_NANOS)
        & ~(((s > 0) & (n < 0)) | ((s < 0) & (n > 0))),
        F.lit(False),
    )


def pair_to_micros(pair) -> Column:
    """seconds * 1,000,000 + nanos div 1,000 (the remainder is dropped toward zero)."""
    p = col_(pair)
    return p["seconds"] * F.lit(MICROS) + (p["nanos"] / 1000).cast("long")


def to_micros(pair) -> Column:
    """A protobuf Timestamp or Duration (seconds, nanos) as microseconds, remainder dropped."""
    return pair_to_micros(pair)


def pair_to_timestamp(pair) -> Column:
    """A valid Timestamp pair as a Spark timestamp (microsecond precision); null when out of range."""
    return F.when(is_valid_timestamp(pair), F.timestamp_micros(pair_to_micros(pair)))


def timestamp_to_pair(ts) -> Column:
    """A Spark timestamp as protobuf (seconds, nanos) with 0 <= nanos < 1e9."""
    us = F.unix_micros(col_(ts))
    return F.when(
        us.isNotNull(),
        F.struct(
            F.floor(us.cast("decimal(20,0)") / F.lit(MICROS)).cast("long").alias("seconds"),
            (F.pmod(us, F.lit(MICROS)) * 1000).cast("int").alias("nanos"),
        ),
    )


def micros_to_duration_pair(us) -> Column:
    """Microseconds as a protobuf Duration (seconds, nanos), both with the sign of the whole."""
    u = col_(us)
    return F.when(
        u.isNotNull(),
        F.struct(
            (u.cast("decimal(20,0)") / F.lit(MICROS)).cast("long").alias("seconds"),
            ((u % F.lit(MICROS)) * 1000).cast("int").alias("nanos"),
        ),
    )


def rfc3339(pair) -> Column:
    """UTC text of a valid Timestamp pair with 0, 3, 6 or 9 fraction digits, e.g. 1970-01-01T00:03:20Z."""
    p = col_(pair)
    n = p["nanos"]
    fraction = (
        F.when(n == 0, F.lit(""))
        .when(n % 1000000 == 0, F.concat(F.lit("."), F.lpad((n / 1000000).cast("int").cast("string"), 3, "0")))
        .when(n % 1000 == 0, F.concat(F.lit("."), F.lpad((n / 1000).cast("int").cast("string"), 6, "0")))
        .otherwise(F.concat(F.lit("."), F.lpad(n.cast("string"), 9, "0")))
    )
    return F.concat(
        F.date_format(F.timestamp_seconds(p["seconds"]), "yyyy-MM-dd'T'HH:mm:ss"), fraction, F.lit("Z")
    )


def series_base(event_type, customer) -> Column:
    """type, or type.customer when a customer is present ('' included); parts are not escaped."""
    return F.concat_ws(".", col_(event_type), col_(customer))


def series_name(event_type, customer, attribute=None, func: str | Column | None = None) -> Column:
    """``type[.customer].count``, or ``type[.customer].attribute.func`` for a rolled-up attribute."""
    base = series_base(event_type, customer)
    if attribute is None:
        return F.concat(base, F.lit(".count"))
    f = F.lit(func) if isinstance(func, str) else func
    return F.concat(base, F.lit("."), col_(attribute), F.lit("."), f)


def merge_function(name) -> Column:
    """The merge function a series name implies: '.min' -> min, '.max' -> max, anything else -> sum."""
    n = col_(name)
    return F.when(n.endswith(".min"), F.lit("min")).when(n.endswith(".max"), F.lit("max")).otherwise(F.lit("sum"))


def minute_floor(ts) -> Column:
    """The UTC minute holding an instant."""
    return F.date_trunc("minute", col_(ts))


def numeric_value(value) -> Column:
    """A stored attribute value usable in a rollup: int as double, double, duration microseconds."""
    v = col_(value)
    return F.coalesce(v["int_value"].cast("double"), v["float_value"], v["duration_value"].cast("double"))


def numeric_attribute(attributes, key) -> Column:
    """Look an attribute up in an attribute map: int as double, double as is, duration as
    microseconds, anything else (or a missing key) null."""
    k = F.lit(key) if isinstance(key, str) else key
    return numeric_value(F.try_element_at(col_(attributes), k))


def raw_to_value(raw) -> Column:
    """A raw attribute value (times as pairs) as the stored value struct (times as timestamps, us)."""
    r = col_(raw)
    return F.when(
        r.isNotNull(),
        F.struct(
            r["bool_value"].alias("bool_value"),
            r["int_value"].alias("int_value"),
            r["float_value"].alias("float_value"),
            r["string_value"].alias("string_value"),
            r["bytes_value"].alias("bytes_value"),
            pair_to_timestamp(r["timestamp_value"]).alias("timestamp_value"),
            F.when(is_valid_duration(r["duration_value"]), pair_to_micros(r["duration_value"])).alias(
                "duration_value"
            ),
        ),
    )


def value_to_raw(value) -> Column:
    """A stored value struct as the raw form the encoder takes (times back to seconds and nanos)."""
    v = col_(value)
    return F.when(
        v.isNotNull(),
        F.struct(
            v["bool_value"].alias("bool_value"),
            v["int_value"].alias("int_value"),
            v["float_value"].alias("float_value"),
            v["string_value"].alias("string_value"),
            v["bytes_value"].alias("bytes_value"),
            timestamp_to_pair(v["timestamp_value"]).alias("timestamp_value"),
            micros_to_duration_pair(v["duration_value"]).alias("duration_value"),
        ),
    )


def attribute_value(c, kind: str | None = None) -> Column:
    """Wrap a column as an attribute value struct with exactly one field set.

    ``kind`` is one of the seven value field names without the ``_value`` suffix (bool, int, float,
    string, bytes, timestamp, duration). Durations are microseconds.
    """
    if kind is None:
        raise ValueError("attribute_value needs the kind of value: " + ", ".join(VALUE_FIELDS))
    field = kind if kind.endswith("_value") else f"{kind}_value"
    if field not in VALUE_FIELDS:
        raise ValueError(f"unknown attribute value kind {kind!r}")
    casts = {
        "bool_value": "boolean",
        "int_value": "bigint",
        "float_value": "double",
        "string_value": "string",
        "bytes_value": "binary",
        "timestamp_value": "timestamp",
        "duration_value": "bigint",
    }
    return F.struct(
        *[
            (col_(c).cast(casts[f]) if f == field else F.lit(None).cast(casts[f])).alias(f)
            for f in VALUE_FIELDS
        ]
    )


def last_value_per_key(entries) -> Column:
    """Keep, for each key of an array of key/value structs, only its last entry, in place."""
    e_ = col_(entries)
    return F.filter(
        e_,
        lambda e, i: ~F.exists(F.slice(e_, i + 2, F.greatest(F.size(e_) - i - 1, F.lit(1))),
                               lambda later: later["key"] == e["key"])
        | (i == F.size(e_) - 1),
    )


def _quoted(c) -> Column:
    """A string as a double-quoted, escaped, single-line literal (JSON string escaping)."""
    as_json = F.to_json(F.array(col_(c)))
    return F.substring(as_json, F.lit(2), F.length(as_json) - 2)


def _pair_text(name: str, pair) -> Column:
    p = col_(pair)
    return F.when(
        p.isNotNull(),
        F.concat(
            F.lit(f"{name} {{ seconds: "), p["seconds"].cast("string"),
            F.lit(" nanos: "), p["nanos"].cast("string"), F.lit(" }"),
        ),
    )


def raw_event_text(event) -> Column:
    """A one-line text form of a raw event (protobuf text style), null for a null event."""
    e = col_(event)

    def value_text(v):
        parts = [
            F.when(v["bool_value"].isNotNull(), F.concat(F.lit("bool_value: "), F.lower(v["bool_value"].cast("string")))),
            F.when(v["int_value"].isNotNull(), F.concat(F.lit("int_value: "), v["int_value"].cast("string"))),
            F.when(v["float_value"].isNotNull(), F.concat(F.lit("float_value: "), v["float_value"].cast("string"))),
            F.when(v["string_value"].isNotNull(), F.concat(F.lit("string_value: "), _quoted(v["string_value"]))),
            F.when(v["bytes_value"].isNotNull(), F.concat(F.lit("bytes_value: "), _quoted(F.base64(v["bytes_value"])))),
            _pair_text("timestamp_value", v["timestamp_value"]),
            _pair_text("duration_value", v["duration_value"]),
        ]
        return F.concat(F.lit("value { "), F.concat_ws(" ", *parts), F.lit(" }"))

    attributes = F.transform(
        e["attributes"],
        lambda a: F.concat(
            F.lit("attributes { key: "), _quoted(a["key"]),
            F.when(a["value"].isNotNull(), F.concat(F.lit(" "), value_text(a["value"]))).otherwise(F.lit("")),
            F.lit(" }"),
        ),
    )
    text = F.concat_ws(
            " ",
            F.concat(F.lit('id: "'), e["id"], F.lit('"')),  # as it is, so that letters can be searched by id
            F.concat(F.lit("type: "), _quoted(e["type"])),
            F.concat(F.lit("source: "), _quoted(e["source"])),
            F.when(e["customer"].isNotNull(), F.concat(F.lit("customer { value: "), _quoted(e["customer"]), F.lit(" }"))),
            _pair_text("timestamp", e["timestamp"]),
            F.array_join(attributes, " "),
        )
    # Whatever could end a line becomes a space.
    return F.when(e.isNotNull(), F.regexp_replace(text, r"[\n\x0b\f\r\x1c-\x1e\x{85}\x{2028}\x{2029}]", " "))
