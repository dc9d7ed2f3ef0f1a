"""Daily values of every series, published once a day as changes.

Reports that copy daily values need to know which of them late data has changed since. Each run takes in the
partial rows committed on one UTC date and lists every series and day that got any, with the value before and
after. Values merge, so a run reads the new rows and the last change of their series and days, nothing else.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions import columns as C
from eventide.operators import series as S
from eventide.sources import tables

CHANGES = "name string, day date, value double, previous double, month date, run_day date"
VALUES = "name string, value double, run_day date, day date"


def _merged(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One ``value`` for each name and ``keys``, by the function that the name implies."""
    return rows.groupBy("name", *keys).agg(*S._stats()).select("name", *keys, S._pick(C.merge_function("name")).alias("value"))


def read_changes(spark: SparkSession, path: str) -> DataFrame:
    """All changes published so far; ``run_day`` prunes those of single runs."""
    if not tables.path_exists(spark, f"{path}/changes"):
        return spark.createDataFrame([], CHANGES)
    return spark.read.schema(CHANGES).parquet(f"{path}/changes")


def read_current_values(spark: SparkSession, path: str) -> DataFrame:
    """The value of every series and day after the last run, and the run that gave it."""
    return spark.read.schema(VALUES).parquet(f"{path}/values")


def publish_changes(spark: SparkSession, partials: DataFrame, path: str, until: dt.date) -> None:
    """Do the runs of all UTC dates after the last finished one, up to and including ``until``.

    Several outstanding runs are done together and give the same rows as one after another. A finished run
    isn't repeated. One that was stopped is done again from the same earlier changes, so it leaves no trace.
    """
    done = tables.read_marker(spark, f"{path}/_finished")
    if done and dt.date.fromisoformat(done) >= until:
        return
    run_day = F.to_date("insert_ts")
    new = partials.where(F.col("insert_ts") < F.lit(until + dt.timedelta(days=1)).cast("timestamp"))
    if done:
        new = new.where(F.col("insert_ts") >= F.lit(dt.date.fromisoformat(done) + dt.timedelta(days=1)).cast("timestamp"))
    batches = _merged(new.select("name", "value", F.to_date("interval_ts").alias("day"), run_day.alias("run_day")), ["day", "run_day"])
    months = [r[0] for r in new.select(F.trunc("interval_ts", "month")).distinct().collect()]  # bounded by the calendar

    # The last earlier change stands for all rows before, as if it were the first run's batch.
    earlier = read_changes(spark, path).where(F.col("month").isin(months))
    earlier = earlier.where(F.col("run_day") <= F.lit(done).cast("date")) if done else earlier.where("false")
    last = earlier.groupBy("name", "day").agg(F.max_by(F.struct("value", "run_day"), "run_day").alias("_last"))
    known = last.join(batches.select("name", "day").distinct(), ["name", "day"], "left_semi").select("name", "day", "_last.*")
    rows = known.withColumn("_new", F.lit(False)).unionByName(batches.withColumn("_new", F.lit(True)))

    # At most one row for each run of a series' day.
    order = Window.partitionBy("name", "day").orderBy("run_day")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    function = C.merge_function("name")
    nan = F.max(F.isnan("value")).over(so_far)
    merged = (
        F.when(nan, F.lit(float("nan")))
        .when(function == "min", F.min("value").over(so_far))
        .when(function == "max", F.max("value").over(so_far))
        .otherwise(F.sum("value").over(so_far))
    )
    changes = (
        rows.withColumn("value", merged)
        .withColumn("previous", F.lag("value").over(order))
        .where("_new")
        .select("name", "day", "value", "previous", F.to_date(F.trunc("day", "month")).alias("month"), "run_day")
    )
    _replace(changes, f"{path}/changes", ["month", "run_day"])

    # Readers' table: only days with a change are written again.
    published = read_changes(spark, path).where(F.col("month").isin(months) & (F.col("run_day") <= F.lit(until)))
    touched = published.where(F.col("run_day") > F.lit(done).cast("date")) if done else published
    standing = published.join(F.broadcast(touched.select("day").distinct()), "day", "left_semi")  # bounded by the calendar
    latest = standing.groupBy("name", "day").agg(F.max_by("value", "run_day").alias("value"), F.max("run_day").alias("run_day"))
    _replace(latest.select("name", "value", "run_day", "day"), f"{path}/values", ["day"])
    tables.write_marker(spark, f"{path}/_finished", until.isoformat())


def _replace(rows: DataFrame, path: str, partition_by: list[str]) -> None:
    (
        rows.repartitionByRange(*partition_by, "name").write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)
    )
