"""Percentiles of event attributes, such as the latency that 95 % of calls stay under.

Sums and maxima of a day can't give the percentiles of a week. So each day keeps a small quantile sketch of
every attribute that has a rollup rule, and the sketches of any span of days merge into that span's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import columns as C
from eventide.operators import rollup as R

#: Size parameter of the sketches: ranks are off by about 0.1 % of the values, in some 50 KB a sketch.
SKETCH_SIZE = 3000
PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def attribute_values(events: DataFrame, rules: DataFrame) -> DataFrame:
    """``event_type``, ``day`` (UTC), ``attribute`` and ``value`` for every event that holds a number in an
    attribute named by a rule for its type, whatever the rule's function. NaN is no number here."""
    per_type = (
        rules.where(F.col("attribute").isNotNull()).groupBy("event_type").agg(F.collect_set("attribute").alias("_names"))
    )
    if per_type.count() <= R.RULES_BROADCAST_LIMIT:
        per_type = F.broadcast(per_type)
    named = events.select(F.col("type").alias("event_type"), "timestamp", "attributes").join(per_type, "event_type")
    lookup = R.map_lookup()
    values = F.transform("_names", lambda n: F.struct(n.alias("attribute"), C.numeric_value(lookup(n)).alias("value")))
    return named.select("event_type", F.to_date("timestamp").alias("day"), F.inline(values)).where(
        F.col("value").isNotNull() & ~F.isnan("value")
    )


def write_daily_summaries(values: DataFrame, path: str) -> None:
    """Write one summary for each attribute and day: the number of values and their sketch. ``values`` holds
    whole days, and a day that is written again is replaced."""
    summaries = values.groupBy("event_type", "attribute", "day").agg(
        F.count("*").alias("measured"), F.kll_sketch_agg_double("value", SKETCH_SIZE).alias("sketch")
    )
    (
        summaries.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("day").parquet(path)
    )


def read_daily_summaries(spark: SparkSession, path: str) -> DataFrame:
    schema = "event_type string, attribute string, measured bigint, sketch binary, day date"
    return spark.read.schema(schema).parquet(path)


def percentiles(summaries: DataFrame, span: Column) -> DataFrame:
    """The number of values and the percentiles of each attribute in each ``span``, an expression over ``day``
    such as its week. Only summaries are read, never events."""
    merged = summaries.groupBy("event_type", "attribute", span).agg(
        F.sum("measured").alias("measured"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("_sketch")
    )
    found = [F.kll_sketch_get_quantile_double("_sketch", F.lit(rank)).alias(name) for name, rank in PERCENTILES.items()]
    return merged.select("*", *found).drop("_sketch")
