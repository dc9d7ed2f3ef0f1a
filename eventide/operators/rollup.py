"""Rollup operators: turn events into per-minute count / sum / min / max series.

An event yields one count measurement and one measurement per matching rule whose attribute holds a
number. Series names are finished strings (``type[.customer].count``, ``type[.customer].attr.func``)
and are never split again. All aggregation is one hash aggregate with map-side combining, so a hot
series (a large share of all events) is reduced inside each task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions import columns as C

ROLLUP_FUNCTIONS = ("sum", "min", "max")
# Largest number of (event type) rule groups that is broadcast to every task; beyond it the rules
# are joined with a shuffle.
RULES_BROADCAST_LIMIT = 100_000


class IllegalRollupRule(ValueError):
    """A rule whose function is not sum, min or max, or whose type or attribute is empty."""


def illegal_rules(rules: DataFrame) -> DataFrame:
    """Rules whose function is not sum, min or max, or whose type or attribute is null or empty."""
    legal = (
        F.col("func").isin(*ROLLUP_FUNCTIONS)
        & F.col("event_type").isNotNull() & (F.col("event_type") != "")
        & F.col("attribute").isNotNull() & (F.col("attribute") != "")
    )
    return rules.where(~F.coalesce(legal, F.lit(False)))


def normalize_rollup_rules(rules: DataFrame) -> DataFrame:
    """Check the rule table and reduce it to distinct legal rules; fail naming the first illegal row.

    Rules on attributes that are never numeric or never sent, and on types that never occur, are legal
    (they simply produce nothing)."""
    rules = rules.select("event_type", "func", "attribute")
    bad = illegal_rules(rules).limit(1).collect()
    if bad:
        row = bad[0]
        raise IllegalRollupRule(
            f"illegal rollup rule: event_type={row['event_type']!r} func={row['func']!r} attribute={row['attribute']!r}"
        )
    return rules.distinct()


def rules_by_type(rules: DataFrame) -> DataFrame:
    """Distinct rules grouped into one array per event type."""
    return rules.groupBy("event_type").agg(
        F.array_sort(F.collect_set(F.struct("func", "attribute"))).alias("rules")
    )


def attach_rules(events: DataFrame, rules: DataFrame, how: str = "left") -> DataFrame:
    """Join each event to its type's rule array (exact, case-sensitive type match).

    The grouped rules are broadcast only when their number of types is within
    ``RULES_BROADCAST_LIMIT``; otherwise the join shuffles on the type."""
    per_type = rules_by_type(rules)
    n_types = per_type.count()
    right = F.broadcast(per_type) if n_types <= RULES_BROADCAST_LIMIT else per_type
    return events.join(right, events["type"] == right["event_type"], how).drop("event_type")


def match_rollups(events: DataFrame, rules: DataFrame, id_column: str = "id") -> DataFrame:
    """One row per (event, distinct rule of its type): event_id, func, attribute."""
    joined = attach_rules(events.select(id_column, "type"), rules, how="inner")
    return joined.select(F.col(id_column).alias("event_id"), F.inline("rules"))


def map_lookup(attributes: str = "attributes") -> Callable[[Column], Column]:
    """Look an attribute up in an EVENT-form attribute map."""
    return lambda key: F.try_element_at(F.col(attributes), key)


def array_lookup(attributes: str = "attributes") -> Callable[[Column], Column]:
    """Look an attribute up in a stored attribute array; a repeated key takes its last value."""
    return lambda key: F.try_element_at(F.filter(F.col(attributes), lambda a: a["key"] == key), F.lit(-1))


def unique_events(event_rows: DataFrame) -> DataFrame:
    """One stored event per id, for counting. If rows sharing an id differ, one with a customer counts."""
    row = F.struct("id", "type", "customer", "timestamp", "attributes")
    order = F.struct(F.col("customer").isNull(), F.col("customer"), F.col("timestamp"), F.col("type"))
    return event_rows.groupBy("id").agg(F.min_by(row, order).alias("_event")).select("_event.*")


def measurements(
    events: DataFrame,
    rules: DataFrame,
    lookup: Callable[[Column], Column] | None = None,
    keep: list[str] | None = None,
) -> DataFrame:
    """Per event, one ``base.count`` measurement of 1.0 plus one ``base.attribute.func`` measurement per
    distinct matching rule whose attribute is an int (as double), a double or a duration (us).

    ``events`` has type, customer, timestamp and attributes; ``keep`` names extra columns to carry
    (e.g. publish_time). Output: name, interval_ts, func, value plus the kept columns."""
    lookup = lookup or map_lookup()
    keep = keep or []
    joined = attach_rules(events.select("type", "customer", "timestamp", "attributes", *keep), rules)
    count_item = F.struct(
        C.series_name(F.col("type"), F.col("customer")).alias("name"), F.lit("count").alias("func"),
        F.lit(1.0).alias("value"),
    )
    rule_items = F.transform(
        F.coalesce(F.col("rules"), F.array().cast("array<struct<func:string,attribute:string>>")),
        lambda r: F.struct(
            C.series_name(F.col("type"), F.col("customer"), r["attribute"], r["func"]).alias("name"),
            r["func"].alias("func"),
            C.numeric_value(lookup(r["attribute"])).alias("value"),
        ),
    )
    return (
        joined.select(
            C.minute_floor(F.col("timestamp")).alias("interval_ts"),
            *[F.col(k) for k in keep],
            F.inline(F.concat(F.array(count_item), rule_items)),
        )
        .where(F.col("value").isNotNull())
        .select("name", "interval_ts", "func", "value", *keep)
    )


def combine(value: str = "value") -> list[Column]:
    """Aggregates needed to merge values with any of the functions (count and sum add)."""
    v = F.col(value)
    return [
        F.sum(v).alias("_sum"),
        F.min(v).alias("_min"),
        F.max(v).alias("_max"),
        F.max(F.isnan(v)).alias("_nan"),
    ]


def combined_value(func: Column) -> Column:
    """Pick the merged value for the group's function. Any NaN makes the value NaN: sum and max
    already propagate it, min would skip it, so min checks explicitly."""
    return (
        F.when(func == "min", F.when(F.col("_nan"), F.lit(float("nan"))).otherwise(F.col("_min")))
        .when(func == "max", F.col("_max"))
        .otherwise(F.col("_sum"))
    )


def aggregate(df: DataFrame, keys: list[str], func: Column) -> DataFrame:
    """Group ``df`` by ``keys`` and merge ``value`` with ``func`` (a column constant within a group)."""
    return (
        df.groupBy(*keys, func.alias("_func"))
        .agg(*combine())
        .select(*keys, combined_value(F.col("_func")).alias("value"))
    )


def rollup_minutes(meas: DataFrame) -> DataFrame:
    """The whole rollup transform: one row per (name, interval_ts, func) with the count, sum, min or
    max of its measurements. Equivalent to the union of the four per-function rollups, in one pass."""
    return (
        meas.groupBy("name", "interval_ts", "func")
        .agg(*combine())
        .select("name", "interval_ts", "func", combined_value(F.col("func")).alias("value"))
    )


def rollup_function(meas: DataFrame, func: str) -> DataFrame:
    """One of the four rollups: func in ('count', 'sum', 'min', 'max')."""
    return rollup_minutes(meas.where(F.col("func") == func)).select("name", "interval_ts", "value")


def rollup_count(meas: DataFrame) -> DataFrame:
    """Events per series and UTC minute (always on, whatever the rules say)."""
    return rollup_function(meas, "count")


def rollup_sum(meas: DataFrame) -> DataFrame:
    """Per-minute sums of the attributes whose rule asks for sum."""
    return rollup_function(meas, "sum")


def rollup_min(meas: DataFrame) -> DataFrame:
    """Per-minute minimums (NaN if any value is NaN) of the attributes whose rule asks for min."""
    return rollup_function(meas, "min")


def rollup_max(meas: DataFrame) -> DataFrame:
    """Per-minute maximums of the attributes whose rule asks for max."""
    return rollup_function(meas, "max")


def merged_series(meas_or_partials: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Merge rows per key with the function the series name implies (count and sum add)."""
    keys = keys or ["name", "interval_ts"]
    return aggregate(meas_or_partials, keys, C.merge_function(F.col("name")))


def arrival_windows(meas: DataFrame, arrival: str = "publish_time") -> DataFrame:
    """Partial rows: measurements grouped per (name, event minute, one-minute arrival window).

    The arrival window decides which events share a partial row, while the key keeps the event's own
    minute, so a late event adds a row for its minute instead of being dropped."""
    with_arrival = meas.withColumn("arrival_minute", C.minute_floor(F.col(arrival)))
    return merged_series(with_arrival, ["name", "interval_ts", "arrival_minute"])


def late_partials(windows: DataFrame) -> DataFrame:
    """(name, minute) pairs that received partials in at least two arrival windows, with their number,
    the latest window and the merged value (sum for count and sum series, min, max)."""
    func = C.merge_function(F.col("name"))
    return (
        windows.groupBy("name", "interval_ts", func.alias("_func"))
        .agg(
            F.count("arrival_minute").alias("partials"),
            F.max("arrival_minute").alias("latest_arrival"),
            *combine(),
        )
        .where(F.col("partials") >= 2)
        .select("name", "interval_ts", "partials", "latest_arrival", combined_value(F.col("_func")).alias("value"))
    )
