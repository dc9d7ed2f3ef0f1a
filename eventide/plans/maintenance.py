"""Jobs that rewrite stored tables: compacting the interval store and erasing a customer.

Both replace only the partitions that change, and a job that stopped halfway is finished by running it again.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.codec import decode_event
from eventide.operators import series as S
from eventide.sources import tables

COMPACT_AFTER = dt.timedelta(hours=168)


def compact_interval_store(spark: SparkSession, path: str, now: dt.datetime, min_age: dt.timedelta = COMPACT_AFTER) -> int:
    """Merge the partial rows of each series minute committed more than ``min_age`` before ``now`` into one
    row with the latest of their commit times. Younger rows and days without anything to merge stay as they
    are, and so does every answer. A batch whose rows were merged can be written again without counting twice.
    Returns the number of days rewritten."""
    tables.finish_replacements(spark, path)
    store = spark.read.parquet(path)
    old = F.col("insert_ts") < S._ts(now - min_age)
    mergeable = store.where(old).groupBy("day", "name", "interval_ts").count().where("count > 1")
    days = [r["day"] for r in mergeable.select("day").distinct().collect()]  # at most one per calendar day
    if not days:
        return 0
    changed = store.where(F.col("day").isin(days))
    run_id = f"compacted-{now:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    merged = S.merged_minutes(
        changed.where(old), ["day"], F.max("insert_id").alias("insert_id"), F.max("insert_ts").alias("insert_ts")
    )
    rows = merged.withColumn("batch", F.lit(run_id)).unionByName(changed.where(~old))
    tables.replace_partitions(spark, path, rows, changed.select("day", "batch"), run_id)
    return len(days)


def customer_series(names: DataFrame, types: DataFrame, customer: str) -> DataFrame:
    """Series names of one customer: ``type.customer.`` and more, for a known event type. When
    ``type.customer`` is itself an event type the name is that type's, and left out."""
    part = f".{customer}."
    positions = F.filter(
        F.sequence(F.lit(1), F.length("name")), lambda i: F.substr(F.col("name"), i, F.lit(len(part))) == part
    )
    owners = types.select(F.col("type").alias("_type")).distinct()
    longer = owners.select(F.col("_type").alias("_longer"))
    owners = owners.join(longer, F.concat("_type", F.lit(f".{customer}")) == F.col("_longer"), "left_anti")
    return (
        names.select("name").distinct().where(F.col("name").contains(part))
        .select("name", F.explode(positions).alias("_at"))
        .withColumn("_type", F.substr(F.col("name"), F.lit(1), F.col("_at") - 1))
        .join(owners, "_type", "left_semi")
        .select("name").distinct()
    )


def _erase(spark: SparkSession, path: str, marked: DataFrame, report: str, table: str, run_id: str) -> None:
    """Remove the rows marked ``_erased`` and write the numbers of rows removed and kept per partition. A run
    that is repeated after a stop keeps the numbers that it counted first."""
    target = f"{report}/table_name={table}"
    repeated = tables.path_exists(spark, f"{target}/_SUCCESS")
    if not repeated:
        counts = marked.groupBy("day", "batch").agg(
            F.count_if("_erased").alias("removed"), F.count_if(~F.col("_erased")).alias("kept")
        )
        counts.write.mode("overwrite").parquet(target)
    touched = spark.read.parquet(target).where("removed > 0").select("day", "batch")
    if touched.isEmpty() or (repeated and marked.where("_erased").isEmpty()):
        return
    rows = marked.join(F.broadcast(touched), ["day", "batch"], "left_semi").where(~F.col("_erased")).drop("_erased")
    tables.replace_partitions(spark, path, rows, touched, run_id)


def erase_customer(
    spark: SparkSession, customer: str, events: str, dead_letters: str, intervals: str, report: str, run_id: str
) -> DataFrame:
    """Erase one customer (compared exactly) from the event table, the dead letters and the interval store.

    Removed are the customer's events, dead letters whose payload decodes to an event of the customer, and
    the customer's series. Returns, per table and UTC day, the rows removed and kept, from the ``report``
    folder. The event table comes last, since its types tell which series are the customer's."""
    for path in (events, dead_letters, intervals):
        tables.finish_replacements(spark, path)
    stored = spark.read.parquet(events)
    partials = spark.read.parquet(intervals)
    series = customer_series(partials, stored, customer).withColumn("_found", F.lit(True))
    marked = partials.join(series, "name", "left").withColumn("_erased", F.col("_found").isNotNull()).drop("_found")
    tables.forget_series(spark, intervals, series)
    _erase(spark, intervals, marked, report, "interval_partials", run_id)

    theirs = F.coalesce(decode_event(F.col("message_data"))["event"]["customer"] == customer, F.lit(False))
    _erase(spark, dead_letters, spark.read.parquet(dead_letters).withColumn("_erased", theirs), report, "dead_letters", run_id)

    theirs = F.coalesce(F.col("customer") == customer, F.lit(False))
    _erase(spark, events, stored.withColumn("_erased", theirs), report, "stored_events", run_id)
    return (
        spark.read.parquet(report)
        .groupBy("table_name", "day")
        .agg(F.sum("removed").alias("removed"), F.sum("kept").alias("kept"))
    )
