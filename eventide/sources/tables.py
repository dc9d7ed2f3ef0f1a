"""Sources and sinks: the message folder topic, the event, dead-letter and interval tables.

Tables are Parquet folders partitioned by UTC day. Every sink writes one batch into its own
``day=<d>/batch=<id>`` partitions with dynamic partition overwrite, so replaying a batch rewrites the
same files and never duplicates rows, while other batches are untouched. A partition that compaction or an
erasure has rewritten since is left as it is. Readers drop ``batch``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DateType, MapType, StructField, StructType

from eventide.schemas import (
    DEAD_LETTER_COLUMNS,
    EVENT_ROW_COLUMNS,
    INTERVAL,
    INTERVAL_COLUMNS,
    MESSAGE,
    MESSAGE_COLUMNS,
)
from eventide.session import checkpoint_root

EVENT_RETENTION_DAYS = 730
DEAD_LETTER_RETENTION_DAYS = 60
READ_STALENESS = dt.timedelta(minutes=1)


# File-system helpers (Hadoop FileSystem, so any scheme the cluster supports works) ---------------


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system the cluster can reach."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def list_partition_values(spark: SparkSession, table: str, column: str) -> list[str]:
    """Values of a top-level ``column=value`` partition folder of a table (no data is read)."""
    fs, p = _fs_path(spark, table)
    if not fs.exists(p):
        return []
    prefix = f"{column}="
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            out.append(name[len(prefix):])
    return out


def delete_partition(spark: SparkSession, table: str, column: str, value: str) -> None:
    """Remove one ``column=value`` folder of a table this library wrote."""
    fs, _ = _fs_path(spark, table)
    jvm = spark.sparkContext._jvm
    fs.delete(jvm.org.apache.hadoop.fs.Path(f"{table.rstrip('/')}/{column}={value}"), True)


# Marker file a sink leaves at the root of each day-partitioned table it writes: the schema written last.
# Retention only ever deletes partitions of tables that carry it.
TABLE_MARKER = "_eventide_table"


# Spark's name for the partition of null values.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small text file, replacing one that is there."""
    fs, p = _fs_path(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text, "utf-8"))
    out.close()


def read_marker(spark: SparkSession, path: str) -> str | None:
    """The text of a marker file, null when there is none."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    stream.close()
    return text


def _write_partitioned(df: DataFrame, path: str, partition_by: list[str]) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )
    marker = f"{path.rstrip('/')}/{TABLE_MARKER}"
    schema = df.drop(*partition_by).schema.json()
    if read_marker(df.sparkSession, marker) != schema:
        write_marker(df.sparkSession, marker, schema)


def _write_batch(rows: DataFrame, path: str, batch_id: str) -> None:
    """Write one batch's rows, which have a ``day``, to its partitions of a table.

    When the batch is written again, days that compaction or an erasure has rewritten are skipped, since their
    rows are already part of what stands there, and days that no longer get rows are emptied."""
    spark = rows.sparkSession
    finish_replacements(spark, path)
    settled = rewritten_days(spark, path, batch_id)
    if settled:
        rows = rows.where(F.col("day").isNull() | ~F.col("day").isin(settled))
    fs, pattern = _fs_path(spark, f"{path.rstrip('/')}/day=*/batch={batch_id}")
    found = [status.getPath().getParent().getName().removeprefix("day=") for status in fs.globStatus(pattern) or []]
    rows = rows.withColumn("batch", F.lit(str(batch_id)))
    _write_partitioned(rows, path, ["day", "batch"])
    earlier = set(found) - {d.isoformat() for d in settled}
    if earlier:
        filled = {str(r["day"]) for r in rows.select("day").distinct().collect()}  # at most one per calendar day
        nothing = spark.createDataFrame([], rows.drop("day", "batch").schema)
        for day in earlier - filled - {NULL_PARTITION}:
            nothing.write.mode("overwrite").parquet(f"{path.rstrip('/')}/day={day}/batch={batch_id}")


def _utc_day(ts: Column) -> Column:
    return F.to_date(ts)


# Sources -------------------------------------------------------------------------------------------


def read_messages(spark: SparkSession, path: str, stream: bool = False, max_files_per_trigger: int | None = None):
    """Raw bus messages with the fixed MESSAGE schema, as a batch or a stream; nothing is decoded,
    filtered or deduplicated. Nested folders (one per published batch) are read recursively."""
    reader = spark.readStream if stream else spark.read
    reader = reader.schema(MESSAGE).option("recursiveFileLookup", "true")
    if stream and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path).select(*MESSAGE_COLUMNS)


def read_events(messages: DataFrame) -> DataFrame:
    """Validated binary events from republished messages as EVENT rows plus their publish_time.

    The messages were validated when they were published, so no rule is applied again; copies with the
    same 'event.id' header count once (the earliest arrival)."""
    from eventide.operators.ingest import decode_messages, dedup_messages, event_columns

    decoded = decode_messages(dedup_messages(messages)).where(F.col("event").isNotNull())
    return decoded.select(*event_columns("event"), F.col("publish_time"))


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """A day-partitioned table written by this library, without its batch bookkeeping column. With a
    ``schema``, fields that older files lack are null, nested ones included."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(StructType([*schema.fields, StructField("day", DateType())]))
    df = reader.parquet(path)
    return df.drop("batch") if "batch" in df.columns else df


def read_batch(spark: SparkSession, path: str, batch_id: str, schema: StructType) -> DataFrame:
    """The rows one batch added to a day-partitioned table; other batches' folders are not listed."""
    pattern = f"{path.rstrip('/')}/day=*/batch={batch_id}"
    fs, p = _fs_path(spark, pattern)
    if not fs.globStatus(p):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(pattern)


# Sinks ---------------------------------------------------------------------------------------------


def write_events(rows: DataFrame, path: str, batch_id: str) -> None:
    """Append event rows to the event table, partitioned by UTC event day and clustered by type,
    source and customer. The range partitioning spreads a hot day or type over many tasks; sorting
    within tasks gives each file ordered runs that Parquet min/max statistics can skip."""
    out = rows.select(*EVENT_ROW_COLUMNS).withColumn("day", _utc_day(F.col("timestamp")))
    # The id hash as the last range key lets one hot (day, type, source, customer) span several tasks.
    out = out.repartitionByRange("day", "type", "source", "customer", F.xxhash64("id")).sortWithinPartitions(
        "day", "type", "source", "customer"
    )
    _write_batch(out, path, batch_id)


def write_dead_letters(rows: DataFrame, path: str, batch_id: str) -> None:
    """Append dead-letter rows, partitioned by the UTC day they were received."""
    out = rows.select(*DEAD_LETTER_COLUMNS).withColumn("day", _utc_day(F.col("received_at")))
    _write_batch(out, path, batch_id)


def write_messages(spark: SparkSession, messages: DataFrame, topic: str, batch_id: str) -> bool:
    """Publish messages (headers, data) to a folder topic as one new sub-folder per batch.

    Each message gets a unique message_id (batch id and position) and the write time as publish_time.
    A batch is written to a hidden folder, which readers skip, and renamed when it is whole. So readers see all
    of a batch or nothing, also when a job stops on the way. Publishing a batch id again is a no-op. Returns
    whether anything was published."""
    folder, hidden = f"{topic.rstrip('/')}/batch={batch_id}", f"{topic.rstrip('/')}/_unpublished/{batch_id}"
    if path_exists(spark, folder):
        return False
    out = messages.select(
        F.concat(F.lit(f"{batch_id}-"), F.monotonically_increasing_id().cast("string")).alias("message_id"),
        F.current_timestamp().alias("publish_time"),
        F.col("headers"),
        F.col("data"),
    )
    out.write.mode("overwrite").parquet(hidden)
    fs, source = _fs_path(spark, hidden)
    if not fs.rename(source, _fs_path(spark, folder)[1]):
        raise OSError(f"{hidden} could not be renamed to {folder}")
    return True


def published_batches(spark: SparkSession, topic: str) -> list[str]:
    """Batches of a folder topic that are finished; other programs may write theirs in place."""
    batches = list_partition_values(spark, topic, "batch")
    return [b for b in batches if path_exists(spark, f"{topic.rstrip('/')}/batch={b}/_SUCCESS")]


def write_intervals(partials: DataFrame, path: str, batch_id: str) -> None:
    """Append partial aggregates (name, interval_ts, value[, arrival_minute]) to the interval store.

    Rows are only ever added: each gets an insert_id, a 64-bit hash of the batch id and its key, which
    is distinct among a minute's partials and the same when a batch is replayed (so a replay rewrites
    its own partition instead of adding rows), and insert_ts, the commit time."""
    key = [F.col("name"), F.col("interval_ts").cast("string")]
    if "arrival_minute" in partials.columns:
        key.append(F.col("arrival_minute").cast("string"))
    out = partials.select(
        F.col("name"),
        F.col("interval_ts"),
        F.xxhash64(F.lit(str(batch_id)), *key).alias("insert_id"),
        F.col("value").cast("double").alias("value"),
        F.current_timestamp().alias("insert_ts"),
    )
    store_intervals(out, path, batch_id)


def store_intervals(rows: DataFrame, path: str, batch_id: str) -> None:
    """Add rows that already have their insert_id and insert_ts to the interval store."""
    out = rows.select(*INTERVAL_COLUMNS)
    out = out.withColumn("day", _utc_day(F.col("interval_ts")))
    out = out.repartitionByRange("day", "name", "interval_ts").sortWithinPartitions("day", "name", "interval_ts")
    _write_batch(out, path, batch_id)
    _note_series(out.sparkSession, path, batch_id)


def read_intervals(spark: SparkSession, path: str) -> DataFrame:
    """The interval store written by ``write_intervals``: its five columns plus the day partition."""
    return read_table(spark, path).select(*INTERVAL_COLUMNS, "day")


# Catalogue of series names -----------------------------------------------------------------------------


def _catalogue(path: str) -> str:
    return f"{path.rstrip('/')}_catalogue"


def _first_commits(intervals: DataFrame) -> DataFrame:
    return intervals.groupBy("name").agg(F.min("insert_ts").alias("first_commit"))


def _note_series(spark: SparkSession, path: str, batch_id: str) -> None:
    """Add to a store's catalogue the names that a batch brought, or shows to be older than known. A store
    without a catalogue gets one of all its names."""
    catalogue = _catalogue(path)
    if not path_exists(spark, f"{catalogue}/_SUCCESS"):
        _first_commits(read_table(spark, path)).write.mode("overwrite").parquet(catalogue)
        return
    found = _first_commits(read_batch(spark, path, batch_id, INTERVAL))
    known = spark.read.parquet(catalogue).groupBy("name").agg(F.min("first_commit").alias("_known"))
    new = found.join(known, "name", "left").where(F.col("_known").isNull() | (F.col("first_commit") < F.col("_known"))).drop("_known")
    if not new.isEmpty():  # most batches bring no new name, and leave no file
        new.write.mode("append").parquet(catalogue)


def series_catalogue(spark: SparkSession, path: str, now=None, prefix: str = "") -> DataFrame:
    """The series of an interval store as of one minute before ``now``, from its catalogue: every ``name`` that
    starts with ``prefix`` and had a partial row by then, with its first commit and the read time. The partial
    rows themselves aren't read."""
    names = spark.read.parquet(_catalogue(path)).where(F.col("name").startswith(F.lit(prefix)))
    read_ts = (_bound(now) if now is not None else F.current_timestamp()) - F.make_dt_interval(secs=F.lit(READ_STALENESS.total_seconds()))
    first = names.groupBy("name").agg(F.min("first_commit").alias("first_commit"))
    return first.where(F.col("first_commit") <= read_ts).withColumn("read_timestamp", read_ts)


def forget_series(spark: SparkSession, path: str, names: DataFrame) -> None:
    """Take names out of a store's catalogue, after their rows were removed. If this stops on the way, the next
    write to the store makes the catalogue anew."""
    catalogue = _catalogue(path)
    if path_exists(spark, f"{catalogue}/_SUCCESS"):
        checkpoint_root(spark)
        kept = spark.read.parquet(catalogue).join(names.select("name").distinct(), "name", "left_anti").checkpoint()
        kept.write.mode("overwrite").parquet(catalogue)


# Scans, retention, schema evolution -----------------------------------------------------------------


def _bound(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime) and value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value).cast("timestamp")


def scan_table(df: DataFrame, time_column: str, start=None, end=None, day_column: str | None = "day") -> DataFrame:
    """Rows with start <= time_column <= end. Both bounds are required. When the table is partitioned
    by day, the same range is applied to the day column so only the touched partitions are read."""
    if start is None or end is None:
        raise ValueError("a scan needs both a start and an end of its time range")
    lo, hi = _bound(start), _bound(end)
    out = df
    if day_column and day_column in df.columns:
        out = out.where(F.col(day_column).between(F.to_date(lo), F.to_date(hi)))
    return out.where(F.col(time_column).between(lo, hi))


def retention_cutoff(today, retention_days: int) -> dt.date:
    """The first UTC day still kept by a retention of ``retention_days`` counted back from ``today``."""
    if isinstance(today, str):
        today = dt.date.fromisoformat(today[:10])
    if isinstance(today, dt.datetime):
        today = today.date()
    return today - dt.timedelta(days=retention_days)


def expire_partitions(spark: SparkSession, table: str, today, retention_days: int) -> list[str]:
    """Delete the day partitions of a table older than ``today - retention_days``; returns the days
    removed. Only partition folders are listed and deleted: no data file is read. The table must have
    been written by this library's sinks (it carries their marker); anything else is refused."""
    if not path_exists(spark, f"{table.rstrip('/')}/{TABLE_MARKER}"):
        raise ValueError(f"{table} is not a day-partitioned table written by this library; nothing deleted")
    cutoff = retention_cutoff(today, retention_days)
    removed = []
    for value in list_partition_values(spark, table, "day"):
        try:
            day = dt.date.fromisoformat(value)
        except ValueError:
            continue
        if day < cutoff:
            delete_partition(spark, table, "day", value)
            removed.append(value)
    return sorted(removed)


def retained(df: DataFrame, time_column: str, today, retention_days: int, day_column: str | None = "day") -> DataFrame:
    """Rows inside a retention window (UTC day on or after ``today - retention_days``), applied on read
    so expired rows never show even before their partitions are deleted."""
    cutoff = F.lit(retention_cutoff(today, retention_days))
    out = df
    if day_column and day_column in df.columns:
        out = out.where(F.col(day_column) >= cutoff)
    return out.where(_utc_day(F.col(time_column)) >= cutoff)


def read_intervals_as_of(intervals: DataFrame, now=None, staleness: dt.timedelta = READ_STALENESS) -> DataFrame:
    """The interval store as it stood ``staleness`` before ``now``: rows committed by the read time,
    with that read time as a column."""
    read_ts = (_bound(now) if now is not None else F.current_timestamp()) - F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), F.lit(staleness.total_seconds())
    )
    return intervals.where(F.col("insert_ts") <= read_ts).withColumn("read_timestamp", read_ts)


class SchemaChangeRefused(ValueError):
    """An append would change a column's type or drop a column."""


def check_evolution(existing: StructType, incoming: StructType) -> list[str]:
    """Problems that make an append illegal: a dropped column or a changed type. New columns and
    required-to-nullable changes are allowed, also inside structs, arrays and maps."""
    problems = []

    def compare(old: DataType, new: DataType, name: str):
        if isinstance(old, StructType) and isinstance(new, StructType):
            new_fields = {f.name: f.dataType for f in new.fields}
            for f in old.fields:
                inner = f"{name}.{f.name}" if name else f.name
                if f.name in new_fields:
                    compare(f.dataType, new_fields[f.name], inner)
                else:
                    problems.append(f"column {inner} is missing")
        elif isinstance(old, ArrayType) and isinstance(new, ArrayType):
            compare(old.elementType, new.elementType, name)
        elif isinstance(old, MapType) and isinstance(new, MapType):
            compare(old.keyType, new.keyType, name)
            compare(old.valueType, new.valueType, name)
        elif old != new:
            problems.append(f"column {name} changes type from {old.simpleString()} to {new.simpleString()}")

    compare(existing, incoming, "")
    return problems


def check_append(spark: SparkSession, path: str, schema: StructType, partition_by: list[str]) -> None:
    """Refuse a batch with this schema if the table at ``path`` can't take it. The files' schemas are read
    only when the last batch had another schema."""
    if not path_exists(spark, path):
        return
    columns = StructType([f for f in schema.fields if f.name not in partition_by])
    if read_marker(spark, f"{path.rstrip('/')}/{TABLE_MARKER}") == columns.json():
        return
    # Merged over all files: a column that a later batch added counts too.
    existing = spark.read.option("mergeSchema", "true").parquet(path).drop("batch", *partition_by)
    problems = check_evolution(existing.schema, columns)
    if problems:
        raise SchemaChangeRefused("; ".join(problems))


def append_evolving(spark: SparkSession, batch: DataFrame, path: str, batch_id: str,
                    partition_by: list[str] | None = None) -> DataFrame:
    """Append a batch whose schema may add columns or relax required ones; refuse any other change
    before anything is written. Returns the table read back with the merged schema."""
    check_append(spark, path, batch.schema, partition_by or [])
    out = batch.withColumn("batch", F.lit(str(batch_id)))
    _write_partitioned(out, path, (partition_by or []) + ["batch"])
    return spark.read.option("mergeSchema", "true").parquet(path).drop("batch")


# Rewriting ------------------------------------------------------------------------------------------


def replace_partitions(spark: SparkSession, path: str, rows: DataFrame, touched: DataFrame, run_id: str) -> None:
    """Replace the ``touched`` (day, batch) partitions of a table by ``rows``, which name their partition;
    all other partitions stay as they are. Each call needs a ``run_id`` of its own.

    The new rows are first written whole beside the table. A run that stops later is finished from them by
    ``finish_replacements``, so no row is lost or doubled."""
    staging = f"{path.rstrip('/')}_rewrites/run={run_id}"
    rows.write.mode("overwrite").parquet(f"{staging}/rows")
    touched.select("day", "batch").distinct().write.mode("overwrite").parquet(f"{staging}/touched")
    write_marker(spark, f"{staging}/{REWRITE_STATE}", "staged")
    finish_replacements(spark, path)


# How far a rewrite is: its rows are staged, in place, or in place with the staged copy emptied.
REWRITE_STATE = "_state"


def finish_replacements(spark: SparkSession, path: str) -> None:
    """Put the rewritten partitions of every unfinished run in place, note them as rewritten and empty the
    staged copy. Call it before reading rows that are to be rewritten."""
    root = f"{path.rstrip('/')}_rewrites"
    for run in sorted(list_partition_values(spark, root, "run")):
        marker = f"{root}/run={run}/{REWRITE_STATE}"
        state = read_marker(spark, marker)
        if state not in ("staged", "placed"):
            continue
        rows = spark.read.parquet(f"{root}/run={run}/rows")
        nothing = spark.createDataFrame([], rows.schema)
        if state == "staged":
            touched = spark.read.parquet(f"{root}/run={run}/touched")
            touched.write.mode("overwrite").parquet(f"{_rewritten(path)}/run={run}")
            rows.repartitionByRange("day", "batch").write.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            ).partitionBy("day", "batch").parquet(path)
            # Spark replaces only partitions that get rows; those left without any are overwritten one by one.
            emptied = touched.join(rows.select("day", "batch").distinct(), ["day", "batch"], "left_anti")
            for part in emptied.collect():
                nothing.drop("day", "batch").write.mode("overwrite").parquet(
                    f"{path.rstrip('/')}/day={part['day'] or NULL_PARTITION}/batch={part['batch']}"
                )
            write_marker(spark, marker, "placed")
        nothing.write.mode("overwrite").parquet(f"{root}/run={run}/rows")
        write_marker(spark, marker, "done")


def _rewritten(path: str) -> str:
    return f"{path.rstrip('/')}_rewritten"


def rewritten_days(spark: SparkSession, path: str, batch_id: str) -> list[dt.date]:
    """Days of a batch whose rows compaction or an erasure has taken over: at most one per calendar day."""
    if not path_exists(spark, _rewritten(path)):
        return []
    taken = spark.read.schema("day date, batch string").parquet(f"{_rewritten(path)}/run=*")
    days = taken.where((F.col("batch") == str(batch_id)) & F.col("day").isNotNull()).select("day").distinct()
    return [r["day"] for r in days.collect()]


def export_avro(df: DataFrame, path: str, shards: int = 100) -> str:
    """Write a table as at most ``shards`` Avro files. Returns the format name that worked."""
    out = df.repartition(shards)
    last_error = None
    for fmt in ("avro", "org.apache.spark.sql.avro.AvroFileFormat"):
        try:
            out.write.mode("overwrite").format(fmt).save(path)
            return fmt
        except AnalysisException as exc:  # the short name needs the external module to be registered
            last_error = exc
    raise RuntimeError(f"no Avro writer available: {last_error}")


def read_avro(spark: SparkSession, path: str, fmt: str, schema: StructType | None = None) -> DataFrame:
    """Read an Avro export back, with the writer's format name and, optionally, the original schema."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)
