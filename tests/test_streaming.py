"""The ingest and rollup streams give the batch answers, across micro-batches and restarts."""

import datetime as dt
import math

from pyspark.sql import Window
from pyspark.sql import functions as F

from eventide.operators import rollup as R
from eventide.plans.ingest import IngestOutputs, ingest_batch
from eventide.plans.rollup import rollup_batch
from eventide.sources import tables
from eventide.streaming.jobs import StreamFolders, dedup_micro_batch, ingest_stream_results, start_ingest_stream, start_rollup_stream


def split_into_files(spark, messages, folder, parts, only=None):
    """Write the messages in arrival order as ``parts`` files, so a stream sees several micro-batches;
    ``only`` limits the write to some of the part numbers."""
    ordered = messages.withColumn("_part", F.ntile(parts).over(Window.orderBy("publish_time", "message_id")))
    for i in only or range(1, parts + 1):
        ordered.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/part-{i:03d}")


def rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_ingest_stream_equals_batch_across_restarts(spark, data_dir, workdir):
    messages = spark.read.parquet(f"{data_dir}/sf0.001/messages.parquet")
    source = f"{workdir}/source"
    out = IngestOutputs(f"{workdir}/stream-out")
    folders = StreamFolders(f"{workdir}/stream")
    # The first run sees two of four files; the restart resumes from the checkpoint with the rest.
    split_into_files(spark, messages, source, 4, only=[1, 2])
    q = start_ingest_stream(spark, source, out, folders, available_now=True, max_files_per_trigger=1)
    q.awaitTermination()
    first = rows(ingest_stream_results(spark, folders), ["message_id", "format", "event_id", "error"])
    split_into_files(spark, messages, source, 4, only=[3, 4])
    q = start_ingest_stream(spark, source, out, folders, available_now=True, max_files_per_trigger=1)
    q.awaitTermination()
    stream_rows = rows(ingest_stream_results(spark, folders), ["message_id", "format", "event_id", "error"])
    assert set(first) < set(stream_rows)

    batch = ingest_batch(spark, messages, IngestOutputs(f"{workdir}/batch-out"), "b1")
    batch_rows = rows(batch, ["message_id", "format", "event_id", "error"])
    # Copies more than the horizon apart may be kept twice by a stream; everything else is identical.
    assert set(batch_rows) <= set(stream_rows)
    extra = set(stream_rows) - set(batch_rows)
    batch_ids = {r[2] for r in batch_rows}
    assert all(r[2] in batch_ids or r[2] is None for r in extra)
    valid = sum(1 for r in stream_rows if r[3] is None)
    assert tables.read_table(spark, out.events).count() == valid
    assert tables.read_messages(spark, out.republished).count() == valid


def test_rollup_stream_equals_batch(spark, data_dir, workdir):
    messages = spark.read.parquet(f"{data_dir}/sf0.001/messages.parquet")
    rules = R.normalize_rollup_rules(spark.read.parquet(f"{data_dir}/sf0.001/rollup_rules.parquet"))
    out = IngestOutputs(f"{workdir}/ingest")
    ingest_batch(spark, messages, out, "b1").count()
    republished = tables.read_messages(spark, out.republished)
    source = f"{workdir}/topic"
    split_into_files(spark, republished, source, 3)

    expected = {(r[0], r[1]): r[2] for r in rollup_batch(spark, republished, rules, f"{workdir}/batch-store", "b1").collect()}
    store = f"{workdir}/stream-store"
    q = start_rollup_stream(spark, source, rules, store, StreamFolders(f"{workdir}/rollup"), available_now=True,
                            max_files_per_trigger=1)
    q.awaitTermination()
    merged = R.merged_series(tables.read_intervals(spark, store).select("name", "interval_ts", "value"))
    got = {(r[0], r[1]): r[2] for r in merged.collect()}
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert (math.isnan(v) and math.isnan(got[k])) or math.isclose(got[k], v, rel_tol=1e-9), k


def test_a_replayed_micro_batch_writes_nothing_twice(spark, data_dir, workdir):
    from eventide.streaming.jobs import ingest_micro_batch

    messages = spark.read.parquet(f"{data_dir}/sf0.001/messages.parquet")
    out = IngestOutputs(f"{workdir}/out")
    folders = StreamFolders(f"{workdir}/stream")
    ingest_micro_batch(spark, messages, out, folders, "stream-0")
    counts = (tables.read_table(spark, out.events).count(), tables.read_table(spark, out.dead_letters).count(),
              tables.read_messages(spark, out.republished).count(), ingest_stream_results(spark, folders).count())
    # The same micro-batch again, as after a crash before its commit.
    ingest_micro_batch(spark, messages, out, folders, "stream-0")
    again = (tables.read_table(spark, out.events).count(), tables.read_table(spark, out.dead_letters).count(),
             tables.read_messages(spark, out.republished).count(), ingest_stream_results(spark, folders).count())
    assert again == counts
    # A later micro-batch carrying the same copies keeps nothing new.
    ingest_micro_batch(spark, messages, out, folders, "stream-1")
    assert ingest_stream_results(spark, folders).count() == counts[3]


def test_kept_keys_are_forgotten_after_a_day(spark, workdir):
    start = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    table = f"{workdir}/kept_keys"

    def keep(number, hours, key="k"):
        """A made-up message sent in the same minute, processed some hours after the start."""
        row = (f"m{number}", start, {"event.id": key}, b"")
        batch = spark.createDataFrame([row], "message_id string, publish_time timestamp, headers map<string,string>, data binary")
        return dedup_micro_batch(spark, batch, table, f"stream-{number}", start + dt.timedelta(hours=hours)).count()

    assert [keep(0, 0), keep(0, 0), keep(1, 0.5), keep(2, 24), keep(3, 24, "other")] == [1, 1, 0, 0, 1]
    remembered = {r["_key"] for r in spark.read.parquet(table).collect()}
    assert "k" in remembered and keep(9000, 25 * 40, "new") == 1  # hour 0's slot comes round again
    assert "k" not in {r["_key"] for r in spark.read.parquet(table).collect()}
    assert keep(9001, 25 * 40) == 1


def test_state_store_dedup_keeps_one_copy_per_key(spark, data_dir, workdir):
    from eventide.operators import ingest as ops
    from eventide.streaming.jobs import dedup_stream

    messages = spark.read.parquet(f"{data_dir}/sf0.001/messages.parquet")
    source = f"{workdir}/source"
    split_into_files(spark, messages, source, 3)
    stream = dedup_stream(tables.read_messages(spark, source, stream=True, max_files_per_trigger=1))
    out = f"{workdir}/deduped"
    q = (stream.writeStream.format("parquet").option("path", out)
         .option("checkpointLocation", f"{workdir}/dedup-checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    kept = spark.read.parquet(out)
    keys = kept.select(ops.dedup_key().alias("k"))
    batch_keys = ops.dedup_messages(messages).select(ops.dedup_key().alias("k"))
    assert keys.distinct().count() == batch_keys.count()
    assert keys.count() >= batch_keys.count()
