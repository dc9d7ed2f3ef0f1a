"""Sinks, scans, retention, schema evolution and export."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from eventide.plans.ingest import IngestOutputs, ingest_batch
from eventide.schemas import DEAD_LETTER_COLUMNS, EVENT_ROW_COLUMNS, INTERVAL
from eventide.sources import tables

UTC = dt.timezone.utc


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def stored(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/sf0.001/stored_events.parquet").select(*EVENT_ROW_COLUMNS)


def test_event_table_write_is_idempotent_per_batch(spark, data_dir, workdir):
    rows = stored(spark, data_dir)
    path = f"{workdir}/events"
    tables.write_events(rows, path, "b1")
    first = tables.read_table(spark, path).count()
    tables.write_events(rows, path, "b1")
    assert tables.read_table(spark, path).count() == first == rows.count()
    tables.write_events(rows.limit(10), path, "b2")
    assert tables.read_table(spark, path).count() == first + 10
    days = tables.list_partition_values(spark, path, "day")
    assert len(days) == rows.select(F.to_date("timestamp")).distinct().count()


def test_event_files_are_clustered_by_type_source_customer(spark, data_dir, workdir):
    path = f"{workdir}/events"
    tables.write_events(stored(spark, data_dir), path, "b1")
    files = spark.read.parquet(path).select(F.input_file_name().alias("f"), "type", "source", "customer")
    for f in [r["f"] for r in files.select("f").distinct().limit(5).collect()]:
        got = [tuple(r) for r in spark.read.parquet(f.replace("file://", "")).select("type", "source", "customer").collect()]
        key = [(t or "", s or "", c if c is not None else "") for t, s, c in got]
        nulls_first = [(t, s, (0, "") if c is None else (1, c)) for t, s, c in got]
        assert nulls_first == sorted(nulls_first) or key == sorted(key)


def test_scan_requires_a_range_and_prunes_days(spark, data_dir, workdir):
    path = f"{workdir}/events"
    rows = stored(spark, data_dir)
    tables.write_events(rows, path, "b1")
    table = tables.read_table(spark, path)
    with pytest.raises(ValueError):
        tables.scan_table(table, "timestamp", None, "2023-06-30T00:00:00Z")
    start, end = "2023-06-01T00:00:00Z", "2023-06-30T23:59:59.999999Z"
    scanned = tables.scan_table(table, "timestamp", start, end)
    expected = rows.where(F.col("timestamp").between(F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")))
    assert scanned.count() == expected.count()
    plan = plan_of(scanned)
    assert "PartitionFilters: [isnotnull(day" in plan or "PartitionFilters: [" in plan and "day" in plan


def test_expire_removes_old_day_partitions(spark, data_dir, workdir):
    letters = spark.read.parquet(f"{data_dir}/sf0.001/dead_letters.parquet").select(*DEAD_LETTER_COLUMNS)
    path = f"{workdir}/dead_letters"
    tables.write_dead_letters(letters, path, "b1")
    removed = tables.expire_partitions(spark, path, dt.date(2024, 3, 1), 60)
    assert removed and all(d < "2024-01-01" for d in removed)
    left = tables.read_table(spark, path)
    assert left.count() == letters.where(F.to_date("received_at") >= F.lit("2024-01-01").cast("date")).count()
    assert not any(os.path.exists(f"{path}/day={d}") for d in removed)


def test_append_evolving_adds_columns_and_refuses_other_changes(spark, data_dir, workdir):
    rows = stored(spark, data_dir)
    path = f"{workdir}/evolving"
    old = rows.where(F.col("timestamp") < "2023-01-01").drop("customer")
    new = rows.where(F.col("timestamp") >= "2023-01-01").withColumn("load_day", F.to_date("timestamp"))
    tables.append_evolving(spark, old, path, "old")
    merged = tables.append_evolving(spark, new, path, "new")
    assert merged.count() == rows.count()
    assert merged.where(F.col("load_day").isNull()).count() == old.count()
    assert merged.where(F.col("load_day").isNull() & F.col("customer").isNotNull()).count() == 0
    before = merged.count()
    with pytest.raises(tables.SchemaChangeRefused):
        tables.append_evolving(spark, new.withColumn("timestamp", F.col("timestamp").cast("string")), path, "bad1")
    with pytest.raises(tables.SchemaChangeRefused):
        tables.append_evolving(spark, new.drop("source"), path, "bad2")
    assert spark.read.option("mergeSchema", "true").parquet(path).count() == before


def test_avro_export_reads_back_unchanged(spark, data_dir, workdir):
    rows = stored(spark, data_dir)
    fmt = tables.export_avro(rows, f"{workdir}/avro", shards=3)
    files = [f for f in os.listdir(f"{workdir}/avro") if f.endswith(".avro")]
    assert 0 < len(files) <= 3
    back = tables.read_avro(spark, f"{workdir}/avro", fmt, rows.schema)
    assert back.exceptAll(rows).count() == 0 and rows.exceptAll(back).count() == 0


def test_intervals_are_appended_never_updated(spark, workdir):
    t = dt.datetime(2024, 1, 1, 0, 1, tzinfo=UTC)
    partials = spark.createDataFrame([("a.count", t, 2.0), ("a.count", t + dt.timedelta(minutes=1), 1.0)],
                                     "name string, interval_ts timestamp, value double")
    path = f"{workdir}/intervals"
    tables.write_intervals(partials, path, "b1")
    tables.write_intervals(partials, path, "b1")
    tables.write_intervals(partials, path, "b2")
    store = tables.read_intervals(spark, path)
    assert store.count() == 4
    assert store.select("name", "interval_ts", "insert_id").distinct().count() == 4
    assert set(store.columns) >= {f.name for f in INTERVAL.fields} | {"day"}


def test_read_intervals_as_of(spark, data_dir):
    partials = spark.read.parquet(f"{data_dir}/sf0.001/interval_partials.parquet")
    now = dt.datetime(2024, 3, 15, 12, tzinfo=UTC)
    got = tables.read_intervals_as_of(partials, now)
    cutoff = dt.datetime(2024, 3, 15, 11, 59, tzinfo=UTC)
    assert got.count() == partials.where(F.col("insert_ts") <= F.lit(cutoff)).count()
    assert got.select("read_timestamp").distinct().first()[0] == dt.datetime(2024, 3, 15, 11, 59)


def test_ingest_batch_outputs_are_consistent_and_replay_safe(spark, data_dir, workdir):
    messages = spark.read.parquet(f"{data_dir}/sf0.001/messages.parquet")
    outputs = IngestOutputs(f"{workdir}/ingest")
    result = ingest_batch(spark, messages, outputs, "b1").cache()
    valid = result.where("error is null").count()
    invalid = result.where("error is not null").count()
    assert valid + invalid == result.count() == result.select("message_id").distinct().count()
    assert tables.read_table(spark, outputs.events).count() == valid
    assert tables.read_table(spark, outputs.dead_letters).count() == invalid
    assert tables.read_messages(spark, outputs.republished).count() == valid
    ingest_batch(spark, messages, outputs, "b1").count()
    assert tables.read_table(spark, outputs.events).count() == valid
    assert tables.read_table(spark, outputs.dead_letters).count() == invalid
    assert tables.read_messages(spark, outputs.republished).count() == valid


def test_retention_applies_on_read(spark, data_dir):
    letters = spark.read.parquet(f"{data_dir}/sf0.001/dead_letters.parquet")
    kept = tables.retained(letters, "received_at", "2024-03-01", 60)
    assert kept.count() == letters.where(F.to_date("received_at") >= F.lit("2024-01-01").cast("date")).count()


def test_retention_refuses_tables_it_did_not_write(spark, data_dir, workdir):
    foreign = f"{workdir}/foreign"
    spark.read.parquet(f"{data_dir}/sf0.001/dead_letters.parquet").withColumn(
        "day", F.to_date("received_at")).write.partitionBy("day").parquet(foreign)
    before = len(os.listdir(foreign))
    with pytest.raises(ValueError):
        tables.expire_partitions(spark, foreign, dt.date(2024, 3, 1), 60)
    assert len(os.listdir(foreign)) == before


def test_ingest_rerun_on_a_later_day_adds_no_dead_letters(spark, data_dir, workdir, monkeypatch):
    from eventide.plans import ingest

    now = dt.datetime.now

    class Later(dt.datetime):
        @classmethod
        def now(cls, tz=None):
            return now(tz) + dt.timedelta(days=3)

    messages = tables.read_messages(spark, f"{data_dir}/sf0.001/messages.parquet").limit(80)
    outputs = IngestOutputs(f"{workdir}/rerun")
    ingest_batch(spark, messages, outputs, "b1")
    first = tables.read_table(spark, outputs.dead_letters).count()
    monkeypatch.setattr(ingest.dt, "datetime", Later)
    ingest_batch(spark, messages, outputs, "b1")
    assert tables.read_table(spark, outputs.dead_letters).count() == first > 0
