"""Every job of the library, run on a folder of input tables.

Each function takes a session and a folder holding the tables (``messages``, ``stored_events``,
``dead_letters``, ``outbox``, ``rollup_rules``, ``interval_partials``, ``series_requests``, one
Parquet dataset each) and returns the job's result as a DataFrame. Jobs that write tables write them
under a fresh folder below the session's ``spark.checkpoint.dir`` and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide import session as sess
from eventide.functions import calendar as cal
from eventide.operators import customers
from eventide.operators import ingest as ops
from eventide.operators import requests as Q
from eventide.operators import rollup as R
from eventide.operators import series as S
from eventide.plans import maintenance, percentiles, reports, settled, type_tables, value_changes
from eventide.plans.daily import run_day
from eventide.plans.ingest import IngestOutputs, ingest_batch as run_ingest, stage_batch
from eventide.plans.replay import replay_dead_letters
from eventide.plans.rollup import backfill_rollups_from_table as run_backfill
from eventide.plans.rollup import partial_rows, rollup_batch as run_rollup
from eventide.schemas import DEAD_LETTER_COLUMNS, EVENT_ROW_COLUMNS, INTERVAL_COLUMNS, MESSAGE_COLUMNS, ROLLUP_RULE
from eventide.sources import tables

UTC = dt.timezone.utc
DEAD_LETTER_RECEIVED_AT = dt.datetime(2024, 4, 1, tzinfo=UTC)
STAMP_NOW = dt.datetime(2024, 3, 15, 8, 30, 0, 123456, tzinfo=UTC)
ENCODE_NOW = dt.datetime(2024, 3, 15, 8, 30, 0, 123000, tzinfo=UTC)
RETENTION_TODAY = dt.date(2024, 3, 1)
AS_OF_NOW = dt.datetime(2024, 3, 15, 12, 0, tzinfo=UTC)
CATALOGUE_NOW = dt.datetime(2023, 10, 8, tzinfo=UTC)
SETTLE_NOW = dt.datetime(2024, 4, 1, tzinfo=UTC)
SETTLED_REQUEST_NOW = dt.datetime(2024, 6, 1, tzinfo=UTC)
ERASED_CUSTOMER = "acct-7q4m2x"
ADDED_BY_RUN = "name string, interval_ts timestamp, value double, batch string"
ALL_TIME = (dt.datetime(1, 1, 1, tzinfo=UTC), dt.datetime(9999, 12, 31, 23, 59, 59, tzinfo=UTC))
CALENDAR_ZONES = ["UTC", "America/Denver", "Asia/Kathmandu", "Australia/Lord_Howe", "Pacific/Chatham", "America/Sao_Paulo"]


def _start(spark: SparkSession) -> SparkSession:
    return sess.configure(spark)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _messages(spark, tables_dir):
    return _table(spark, tables_dir, "messages").select(*MESSAGE_COLUMNS)


def _rules(spark, tables_dir):
    return _table(spark, tables_dir, "rollup_rules").select("event_type", "func", "attribute")


def _partials(spark, tables_dir):
    return _table(spark, tables_dir, "interval_partials").select(*INTERVAL_COLUMNS)


def _staged(spark, tables_dir) -> DataFrame:
    """Deduplicated, decoded and validated messages (no tables written)."""
    return stage_batch(_messages(spark, tables_dir))


def _valid_events(spark, tables_dir) -> DataFrame:
    """Valid kept events in EVENT form with the arrival time of their message."""
    valid = ops.valid_only(_staged(spark, tables_dir))
    return valid.select(*ops.event_columns("event"), "publish_time")


def _ingest(spark, tables_dir, purpose: str):
    outputs = IngestOutputs(sess.new_work_folder(spark, purpose))
    result = run_ingest(spark, _messages(spark, tables_dir), outputs, batch_id="load-1")
    return outputs, result


# Ingest ---------------------------------------------------------------------------------------------


# DuckDB reference: every raw message as stored.
READ_MESSAGES_SQL = """
SELECT message_id, publish_time, headers, data FROM messages
"""


def read_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw message as stored, nothing decoded or dropped."""
    _start(spark)
    return tables.read_messages(spark, f"{tables_dir.rstrip('/')}/messages.parquet")


def dedup_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw messages without redeliveries and resends: one per event.id header (else message id), earliest first."""
    _start(spark)
    return ops.dedup_messages(_messages(spark, tables_dir))


def validate_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first broken validation rule of every distinct message (null when valid)."""
    _start(spark)
    distinct = _messages(spark, tables_dir).dropDuplicates(["message_id"])
    return ops.validate_events(ops.decode_messages(distinct)).select("message_id", "error")


def route_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each kept message goes to the valid or the invalid output."""
    _start(spark)
    return ops.route_messages(_staged(spark, tables_dir)).select("message_id", "route")


def dead_letter_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid kept messages as dead-letter rows, received at 2024-04-01 UTC."""
    _start(spark)
    return ops.dead_letter_rows(_staged(spark, tables_dir), DEAD_LETTER_RECEIVED_AT)


def event_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid kept events as rows of the stored event table."""
    _start(spark)
    return ops.event_rows(ops.valid_only(_staged(spark, tables_dir)))


def republish_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid kept events re-encoded as binary messages with routing headers."""
    _start(spark)
    return ops.republish_messages(ops.valid_only(_staged(spark, tables_dir)))


def filter_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Republished messages whose event.type header is exactly 'checkout', chosen without decoding."""
    _start(spark)
    republished = ops.republish_messages(ops.valid_only(_staged(spark, tables_dir)))
    return ops.filter_messages(republished, "event.type", "checkout")


def ingest_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole ingest job over the messages; writes the event, dead-letter and republished outputs."""
    _start(spark)
    _, result = _ingest(spark, tables_dir, "ingest-batch")
    return result


def validation_error_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected kept messages per UTC day of arrival and error text."""
    _start(spark)
    return reports.validation_error_counts(_staged(spark, tables_dir))


# DuckDB reference: dead letters per UTC day of receipt and error.
DEAD_LETTER_SUMMARY_SQL = """
SELECT CAST(timezone('UTC', received_at) AS DATE) AS day, error,
       count(*) AS letters, count(DISTINCT message_id) AS distinct_messages, count(event) AS parsed
FROM dead_letters
GROUP BY ALL
"""


def dead_letter_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored dead letters per UTC day of receipt and error: rows, distinct ids, parsed events."""
    _start(spark)
    return reports.dead_letter_summary(_table(spark, tables_dir, "dead_letters"))


def dead_letter_recheck(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct stored dead letter with its stored error and the error the current rules give."""
    _start(spark)
    return reports.dead_letter_recheck(_table(spark, tables_dir, "dead_letters"))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid kept events per UTC day of arrival and lateness class."""
    _start(spark)
    return reports.late_arrivals(_valid_events(spark, tables_dir))


# DuckDB reference: freshness of every series in the interval store.
SERIES_FRESHNESS_SQL = """
SELECT name, count(DISTINCT interval_ts) AS minutes, count(*) AS partial_rows,
       max(interval_ts) AS last_minute, max(insert_ts) AS last_commit,
       max((epoch_us(insert_ts) - epoch_us(interval_ts)) / 1000000.0) AS max_commit_delay_seconds
FROM interval_partials
GROUP BY name
"""


def series_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series in the interval store: minutes, partial rows, last minute and commit, longest commit delay."""
    _start(spark)
    return reports.series_freshness(_partials(spark, tables_dir))


# Publishing -----------------------------------------------------------------------------------------


def _outbox(spark, tables_dir):
    return _table(spark, tables_dir, "outbox").select("outbox_id", "type", "customer", "attributes")


def stamp_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outbox events stamped with a new id, the clock time (2024-03-15 08:30:00.123456 UTC, to the ms) and source 'publisher'."""
    _start(spark)
    stamped = ops.stamp_events(_outbox(spark, tables_dir), source="publisher", now=STAMP_NOW)
    return stamped.select("outbox_id", "id", "type", "source", "customer", "timestamp", "attributes")


def encode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outbox events (id = outbox id) encoded as binary messages with id and timestamp headers."""
    _start(spark)
    events = ops.stamp_events(
        _outbox(spark, tables_dir), source="publisher", now=ENCODE_NOW, id_column=F.col("outbox_id").cast("string")
    )
    return ops.encode_messages(events, keep=["outbox_id"])


def publish_outbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outbox events stamped, encoded and published to a message folder the ingest stream can read."""
    _start(spark)
    from eventide.plans.publish import publish_outbox as run_publish

    root = sess.new_work_folder(spark, "publish")
    return run_publish(spark, _outbox(spark, tables_dir), f"{root}/log", f"{root}/topic", batch_id="outbox-1")


# Tables ---------------------------------------------------------------------------------------------


def write_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid kept events appended to a day-partitioned event table, read back."""
    _start(spark)
    root = sess.new_work_folder(spark, "events")
    path = f"{root}/events"
    # Clustering reads its input twice, so the decoded messages are stored first.
    _staged(spark, tables_dir).write.parquet(f"{root}/staged")
    tables.write_events(ops.event_rows(ops.valid_only(spark.read.parquet(f"{root}/staged"))), path, "load-1")
    return tables.read_table(spark, path).select(*EVENT_ROW_COLUMNS, "day")


def write_dead_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid kept messages appended to a day-partitioned dead-letter table, read back."""
    _start(spark)
    path = f"{sess.new_work_folder(spark, 'dead-letters')}/dead_letters"
    tables.write_dead_letters(ops.dead_letter_rows(_staged(spark, tables_dir), DEAD_LETTER_RECEIVED_AT), path, "load-1")
    return tables.read_table(spark, path).select(*DEAD_LETTER_COLUMNS, "day")


def write_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Republished messages written to a folder topic with new ids and publish times, read back."""
    _start(spark)
    topic = f"{sess.new_work_folder(spark, 'topic')}/republished"
    republished = ops.republish_messages(ops.valid_only(_staged(spark, tables_dir)))
    tables.write_messages(spark, republished, topic, "load-1")
    return tables.read_messages(spark, topic)


def write_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partial rows of the rollup appended to a day-partitioned interval store, read back."""
    _start(spark)
    path = f"{sess.new_work_folder(spark, 'intervals')}/intervals"
    normalized = R.normalize_rollup_rules(_rules(spark, tables_dir))
    tables.write_intervals(partial_rows(_valid_events(spark, tables_dir), normalized), path, "load-1")
    return tables.read_intervals(spark, path)


def _event_table(spark, tables_dir, purpose):
    path = f"{sess.new_work_folder(spark, purpose)}/events"
    tables.write_events(_table(spark, tables_dir, "stored_events").select(*EVENT_ROW_COLUMNS), path, "load-1")
    return path


def _dead_letter_table(spark, tables_dir, purpose):
    path = f"{sess.new_work_folder(spark, purpose)}/dead_letters"
    tables.write_dead_letters(_table(spark, tables_dir, "dead_letters").select(*DEAD_LETTER_COLUMNS), path, "load-1")
    return path


# DuckDB reference: stored events of June 2023, both ends inclusive.
SCAN_EVENTS_SQL = """
SELECT id, type, source, customer, "timestamp", attributes
FROM stored_events
WHERE "timestamp" BETWEEN TIMESTAMPTZ '2023-06-01 00:00:00+00' AND TIMESTAMPTZ '2023-06-30 23:59:59.999999+00'
"""


def scan_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored events of June 2023 from the day-partitioned event table."""
    _start(spark)
    path = _event_table(spark, tables_dir, "scan-events")
    scanned = tables.scan_table(
        tables.read_table(spark, path), "timestamp", "2023-06-01T00:00:00Z", "2023-06-30T23:59:59.999999Z"
    )
    return scanned.select(*EVENT_ROW_COLUMNS)


# DuckDB reference: dead letters received 2024-01-15 to 2024-02-14, both ends inclusive.
SCAN_DEAD_LETTERS_SQL = """
SELECT message_id, message_data, message_attributes, received_at, error, event
FROM dead_letters
WHERE received_at BETWEEN TIMESTAMPTZ '2024-01-15 00:00:00+00' AND TIMESTAMPTZ '2024-02-14 23:59:59.999999+00'
"""


def scan_dead_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dead letters received from 2024-01-15 to 2024-02-14 from the day-partitioned table."""
    _start(spark)
    path = _dead_letter_table(spark, tables_dir, "scan-dead-letters")
    scanned = tables.scan_table(
        tables.read_table(spark, path), "received_at", "2024-01-15T00:00:00Z", "2024-02-14T23:59:59.999999Z"
    )
    return scanned.select(*DEAD_LETTER_COLUMNS)


# DuckDB reference: stored events kept by a 730-day retention on 2024-03-01.
EXPIRE_EVENTS_SQL = """
SELECT id, type, source, customer, "timestamp", attributes
FROM stored_events
WHERE CAST(timezone('UTC', "timestamp") AS DATE) >= DATE '2024-03-01' - 730
"""


def expire_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event table after dropping day partitions older than 730 days before 2024-03-01."""
    _start(spark)
    path = _event_table(spark, tables_dir, "expire-events")
    tables.expire_partitions(spark, path, RETENTION_TODAY, tables.EVENT_RETENTION_DAYS)
    return tables.read_table(spark, path).select(*EVENT_ROW_COLUMNS)


# DuckDB reference: dead letters kept by a 60-day retention on 2024-03-01.
EXPIRE_DEAD_LETTERS_SQL = """
SELECT message_id, message_data, message_attributes, received_at, error, event
FROM dead_letters
WHERE CAST(timezone('UTC', received_at) AS DATE) >= DATE '2024-03-01' - 60
"""


def expire_dead_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dead-letter table after dropping day partitions older than 60 days before 2024-03-01."""
    _start(spark)
    path = _dead_letter_table(spark, tables_dir, "expire-dead-letters")
    tables.expire_partitions(spark, path, RETENTION_TODAY, tables.DEAD_LETTER_RETENTION_DAYS)
    return tables.read_table(spark, path).select(*DEAD_LETTER_COLUMNS)


def export_avro(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored events (and dead letters) exported as at most 100 Avro files, read back."""
    _start(spark)
    root = sess.new_work_folder(spark, "avro")
    events = _table(spark, tables_dir, "stored_events").select(*EVENT_ROW_COLUMNS)
    letters = _table(spark, tables_dir, "dead_letters").select(*DEAD_LETTER_COLUMNS)
    fmt = tables.export_avro(events, f"{root}/events", shards=100)
    tables.export_avro(letters, f"{root}/dead_letters", shards=100)
    return tables.read_avro(spark, f"{root}/events", fmt, events.schema).select(*EVENT_ROW_COLUMNS)


# DuckDB reference: the interval store as of one minute before 2024-03-15 12:00 UTC.
READ_INTERVALS_AS_OF_SQL = """
SELECT name, interval_ts, insert_id, value, insert_ts, TIMESTAMPTZ '2024-03-15 11:59:00+00' AS read_timestamp
FROM interval_partials
WHERE insert_ts <= TIMESTAMPTZ '2024-03-15 11:59:00+00'
"""


def read_intervals_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The interval store as it stood at 2024-03-15 11:59 UTC, with that read time."""
    _start(spark)
    return tables.read_intervals_as_of(_partials(spark, tables_dir), AS_OF_NOW)


def read_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events read back from the republished topic of an ingest run, with their arrival time."""
    _start(spark)
    outputs, _ = _ingest(spark, tables_dir, "read-events")
    return tables.read_events(tables.read_messages(spark, outputs.republished))


# Rollups --------------------------------------------------------------------------------------------


# DuckDB reference: the distinct rules (every rule of the table is legal).
NORMALIZE_ROLLUP_RULES_SQL = """
SELECT DISTINCT event_type, func, attribute FROM rollup_rules
"""


def normalize_rollup_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct legal rollup rules (the job fails on an illegal one)."""
    _start(spark)
    return R.normalize_rollup_rules(_rules(spark, tables_dir))


def match_rollups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid kept event paired with every distinct rule of its type."""
    _start(spark)
    normalized = R.normalize_rollup_rules(_rules(spark, tables_dir))
    return R.match_rollups(_valid_events(spark, tables_dir), normalized)


def _measurements(spark, tables_dir, keep=None):
    normalized = R.normalize_rollup_rules(_rules(spark, tables_dir))
    return R.measurements(_valid_events(spark, tables_dir), normalized, keep=keep)


def measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One count per valid kept event plus one value per matching rule with a numeric attribute."""
    _start(spark)
    return _measurements(spark, tables_dir).select("name", "interval_ts", "value")


def rollup_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid kept events per series and UTC minute."""
    _start(spark)
    return R.rollup_count(_measurements(spark, tables_dir))


def rollup_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute sums of the attributes whose rule asks for sum."""
    _start(spark)
    return R.rollup_sum(_measurements(spark, tables_dir))


def rollup_min(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute minimums of the attributes whose rule asks for min."""
    _start(spark)
    return R.rollup_min(_measurements(spark, tables_dir))


def rollup_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute maximums of the attributes whose rule asks for max."""
    _start(spark)
    return R.rollup_max(_measurements(spark, tables_dir))


def rollup_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All four rollups in one pass, labelled by the function that made each row."""
    _start(spark)
    return R.rollup_minutes(_measurements(spark, tables_dir))


def arrival_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rollup values per series, event minute and one-minute arrival window."""
    _start(spark)
    return R.arrival_windows(_measurements(spark, tables_dir, keep=["publish_time"]))


def late_partials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series minutes that received partials in two or more arrival windows, with their merge."""
    _start(spark)
    return R.late_partials(R.arrival_windows(_measurements(spark, tables_dir, keep=["publish_time"])))


def _ingest_then_rollup(spark, tables_dir, rules, purpose):
    outputs, _ = _ingest(spark, tables_dir, purpose)
    store = f"{outputs.root}/intervals"
    merged = run_rollup(spark, tables.read_messages(spark, outputs.republished), rules, store, batch_id="rollup-1")
    return store, merged


def rollup_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest, then roll the republished events up into the interval store; merged minutes of the run."""
    _start(spark)
    _, merged = _ingest_then_rollup(spark, tables_dir, _rules(spark, tables_dir), "rollup-batch")
    return merged


def ingest_and_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both stages end to end on the raw messages; merged minutes of the run."""
    _start(spark)
    _, merged = _ingest_then_rollup(spark, tables_dir, _rules(spark, tables_dir), "ingest-and-rollup")
    return merged


def daily_counts_in_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many page views without a customer happened on each Denver calendar day."""
    _start(spark)
    no_rules = spark.createDataFrame([], ROLLUP_RULE)
    store, _ = _ingest_then_rollup(spark, tables_dir, no_rules, "daily-counts")
    values = S.interval_values(
        tables.read_intervals(spark, store), "page_view.count", ALL_TIME[0], ALL_TIME[1], "America/Denver", "GRAN_DAY"
    )
    return values.select("bucket_start", "value")


def backfill_rollups_from_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rollups recomputed for 2023 from the stored event table and appended to a store."""
    _start(spark)
    return run_backfill(
        spark,
        _table(spark, tables_dir, "stored_events"),
        _rules(spark, tables_dir),
        "2023-01-01T00:00:00Z",
        "2023-12-31T23:59:59.999999Z",
        intervals_path=f"{sess.new_work_folder(spark, 'backfill')}/intervals",
        batch_id="backfill-2023",
    )


def daily_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest and rollup run once for every UTC day on which messages arrived, in order; the series minutes
    that each run added to the interval store."""
    _start(spark)
    outputs = IngestOutputs(sess.new_work_folder(spark, "daily-runs"))
    store = f"{outputs.root}/intervals"
    messages, rules = _messages(spark, tables_dir), _rules(spark, tables_dir)
    days = messages.select(F.to_date("publish_time").alias("day")).distinct().orderBy("day").collect()
    for row in days:
        run_day(spark, messages, rules, outputs, store, row["day"])
    added = spark.read.schema(ADDED_BY_RUN).parquet(store).withColumn("run_day", F.to_date("batch"))
    return R.merged_series(added, ["run_day", "name", "interval_ts"])


# DuckDB reference: how the stored events of each rule's type fare with its attribute.
RULE_COVERAGE_SQL = """
WITH rules AS (SELECT DISTINCT event_type, func, attribute FROM rollup_rules),
found AS (
    SELECT event_type, func, attribute, id,
           list_filter(attributes, lambda a: a.key = attribute)[-1] AS last_element
    FROM rules JOIN stored_events ON type = event_type
), judged AS (
    SELECT event_type, func, attribute, id, last_element IS NULL AS missing,
           coalesce(last_element.int_value IS NOT NULL OR last_element.float_value IS NOT NULL
                    OR last_element.duration_value IS NOT NULL, false) AS used
    FROM found
)
SELECT event_type, func, attribute, count(DISTINCT id) AS events,
       count(DISTINCT id) FILTER (used) AS used,
       count(DISTINCT id) FILTER (NOT used AND NOT missing) AS not_numeric,
       count(DISTINCT id) FILTER (missing) AS missing
FROM rules LEFT JOIN judged USING (event_type, func, attribute)
GROUP BY ALL
"""


def rule_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each rollup rule, the stored events that feed it and those it skips, by reason."""
    _start(spark)
    return reports.rule_coverage(_table(spark, tables_dir, "stored_events"), _rules(spark, tables_dir))


def audit_rollups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The interval store against what the stored events give, per series and day."""
    _start(spark)
    return reports.audit_rollups(
        _table(spark, tables_dir, "stored_events"), _rules(spark, tables_dir), _partials(spark, tables_dir)
    )


# Customers ------------------------------------------------------------------------------------------


def _customer_events(spark, tables_dir) -> DataFrame:
    valid = ops.valid_only(_staged(spark, tables_dir))
    return ops.event_rows(valid).select("customer", "type", "timestamp").where(F.col("customer").isNotNull())


def customer_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's valid events in sessions that half an hour without events separates."""
    _start(spark)
    return customers.customer_sessions(_customer_events(spark, tables_dir))


def purchase_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers per day of their first page view, and how many reached cart and checkout within a week."""
    _start(spark)
    path = f"{sess.new_work_folder(spark, 'funnel')}/events"
    _customer_events(spark, tables_dir).write.parquet(path)  # used twice: payloads are decoded once
    return customers.purchase_funnel(spark.read.parquet(path))


# DuckDB reference: distinct customers of the 1, 7 and 30 days that end with each day.
ACTIVE_CUSTOMERS_SQL = """
WITH active AS (
    SELECT DISTINCT customer, CAST(timezone('UTC', "timestamp") AS DATE) AS day FROM stored_events WHERE customer IS NOT NULL
), days AS (
    SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM active
)
SELECT d.day, count(DISTINCT customer) FILTER (a.day = d.day) AS daily,
       count(DISTINCT customer) FILTER (a.day > d.day - 7) AS weekly, count(DISTINCT customer) AS monthly
FROM days d LEFT JOIN active a ON a.day BETWEEN d.day - 29 AND d.day
GROUP BY d.day
"""


def active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct customers active on each day, in the last 7 days and in the last 30 days."""
    _start(spark)
    return customers.active_customers(_table(spark, tables_dir, "stored_events"), {"daily": 1, "weekly": 7, "monthly": 30})


# DuckDB reference: per month of first activity, how many customers are active in it and each later month.
CUSTOMER_RETENTION_SQL = """
WITH active AS (
    SELECT DISTINCT customer, CAST(date_trunc('month', timezone('UTC', "timestamp")) AS DATE) AS month
    FROM stored_events WHERE customer IS NOT NULL
), first_months AS (
    SELECT customer, min(month) AS cohort FROM active GROUP BY customer
), cohorts AS (
    SELECT cohort, count(*) AS customers,
           unnest(generate_series(cohort, (SELECT max(month) FROM active), INTERVAL 1 MONTH)) AS month
    FROM first_months GROUP BY cohort
)
SELECT c.cohort, datediff('month', c.cohort, c.month) AS months_later, any_value(customers) AS customers, count(a.customer) AS active
FROM cohorts c
LEFT JOIN (SELECT * FROM active JOIN first_months USING (customer)) a ON a.cohort = c.cohort AND a.month = c.month
GROUP BY c.cohort, c.month
"""


def customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of each month's new customers are active again in every later month."""
    _start(spark)
    return customers.customer_retention(_table(spark, tables_dir, "stored_events"))


# Upkeep ---------------------------------------------------------------------------------------------


def dead_letter_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Letters that a faulty release left behind, ingested again: those that now validate and whose events
    are not stored yet."""
    _start(spark)
    outputs = IngestOutputs(sess.new_work_folder(spark, "replay"))
    letters, stored = _table(spark, tables_dir, "incident_letters"), _table(spark, tables_dir, "stored_events")
    return replay_dead_letters(spark, letters, outputs, "replay-1", archive=stored)


def _interval_store(spark, tables_dir, purpose) -> str:
    path = f"{sess.new_work_folder(spark, purpose)}/intervals"
    tables.store_intervals(_partials(spark, tables_dir), path, "load-1")
    return path


# DuckDB reference: partial rows committed before 2024-03-25 merged per series and minute, others as stored.
COMPACT_INTERVAL_STORE_SQL = """
SELECT name, interval_ts,
       CASE WHEN bool_or(isnan(value)) THEN CAST('NaN' AS DOUBLE)
            WHEN suffix(name, '.min') THEN min(value)
            WHEN suffix(name, '.max') THEN max(value)
            ELSE sum(value) END AS value,
       max(insert_ts) AS insert_ts
FROM interval_partials
WHERE insert_ts < TIMESTAMPTZ '2024-03-25 00:00:00+00'
GROUP BY name, interval_ts
UNION ALL
SELECT name, interval_ts, value, insert_ts
FROM interval_partials
WHERE insert_ts >= TIMESTAMPTZ '2024-03-25 00:00:00+00'
"""


def compact_interval_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The interval store after merging partial rows that were a week old on 2024-04-01."""
    _start(spark)
    path = _interval_store(spark, tables_dir, "compact")
    maintenance.compact_interval_store(spark, path, SETTLE_NOW)
    return tables.read_intervals(spark, path).select("name", "interval_ts", "value", "insert_ts")


def erase_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One customer erased from events, dead letters and series; rows removed and kept per table and day."""
    _start(spark)
    events = _event_table(spark, tables_dir, "erase")
    letters = _dead_letter_table(spark, tables_dir, "erase")
    store = _interval_store(spark, tables_dir, "erase")
    report = f"{sess.new_work_folder(spark, 'erase')}/report"
    return maintenance.erase_customer(spark, ERASED_CUSTOMER, events, letters, store, report, "erase-1")


# Series ---------------------------------------------------------------------------------------------


def unusual_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which a count series ran at over double or under half its usual level."""
    _start(spark)
    return S.unusual_days(_partials(spark, tables_dir))


# DuckDB reference: checkout.amount.sum partials from 2023-12-01 to 2024-01-31 23:59, both inclusive.
SELECT_SERIES_SQL = """
SELECT name, interval_ts, insert_id, value, insert_ts
FROM interval_partials
WHERE name = 'checkout.amount.sum'
  AND interval_ts BETWEEN TIMESTAMPTZ '2023-12-01 00:00:00+00' AND TIMESTAMPTZ '2024-01-31 23:59:00+00'
"""


def select_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partial rows of checkout.amount.sum from 2023-12-01 to 2024-01-31 23:59, both ends included."""
    _start(spark)
    return S.select_series(_partials(spark, tables_dir), "checkout.amount.sum", "2023-12-01T00:00:00Z", "2024-01-31T23:59:00Z")


# DuckDB reference: each minute's partials merged by the series' suffix function; NaN wins.
MERGE_PARTIALS_SQL = """
SELECT name, interval_ts,
       CASE WHEN bool_or(isnan(value)) THEN CAST('NaN' AS DOUBLE)
            WHEN suffix(name, '.min') THEN min(value)
            WHEN suffix(name, '.max') THEN max(value)
            ELSE sum(value) END AS value,
       count(*) AS partials
FROM interval_partials
GROUP BY name, interval_ts
"""


def merge_partials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every series minute with its partial rows merged by the series' function."""
    _start(spark)
    return S.merge_partials(_partials(spark, tables_dir))


# DuckDB reference: page_view.count per America/Denver day (local midnight is never skipped or
# repeated there), 2023-10-01 to 2024-03-31 23:59, one aggregation level.
INTERVAL_VALUES_SQL = """
SELECT name,
       timezone('America/Denver', date_trunc('day', timezone('America/Denver', interval_ts))) AS bucket_start,
       CASE WHEN bool_or(isnan(value)) THEN CAST('NaN' AS DOUBLE) ELSE sum(value) END AS value
FROM interval_partials
WHERE name = 'page_view.count'
  AND interval_ts BETWEEN TIMESTAMPTZ '2023-10-01 00:00:00+00' AND TIMESTAMPTZ '2024-03-31 23:59:00+00'
GROUP BY ALL
"""


def interval_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """page_view.count per America/Denver day, with its own merge function."""
    _start(spark)
    return S.interval_values(_partials(spark, tables_dir))


# DuckDB reference: the busiest merged minute of page_view.count per Europe/Berlin day.
INTERVAL_VALUES_REAGGREGATED_SQL = """
WITH minutes AS (
    SELECT name, interval_ts,
           CASE WHEN bool_or(isnan(value)) THEN CAST('NaN' AS DOUBLE) ELSE sum(value) END AS value
    FROM interval_partials
    WHERE name = 'page_view.count'
      AND interval_ts BETWEEN TIMESTAMPTZ '2023-10-01 00:00:00+00' AND TIMESTAMPTZ '2024-03-31 23:59:00+00'
    GROUP BY ALL
)
SELECT name,
       timezone('Europe/Berlin', date_trunc('day', timezone('Europe/Berlin', interval_ts))) AS bucket_start,
       CASE WHEN bool_or(isnan(value)) THEN CAST('NaN' AS DOUBLE) ELSE max(value) END AS value
FROM minutes
GROUP BY ALL
"""


def interval_values_reaggregated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The busiest merged minute of page_view.count per Europe/Berlin day."""
    _start(spark)
    return S.interval_values_reaggregated(_partials(spark, tables_dir))


def localize_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly page_view.count buckets around the 2023 Denver autumn change, in local time."""
    _start(spark)
    values = S.interval_values(
        _partials(spark, tables_dir), "page_view.count", "2023-11-04T00:00:00Z", "2023-11-06T23:59:00Z",
        "America/Denver", "GRAN_HOUR",
    )
    return S.localize_intervals(values, "America/Denver")


def pack_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily UTC buckets of every checkout.* series packed into aligned arrays."""
    _start(spark)
    partials = _partials(spark, tables_dir).where(F.col("name").startswith("checkout."))
    rows = S.select_series(partials, None, ALL_TIME[0], ALL_TIME[1])
    values = S.bucket_values(
        rows, ["name"], cal.bucket_start(F.col("interval_ts"), "UTC", "GRAN_DAY"), S.function_column("AGG_NONE")
    )
    return S.pack_intervals(values)


def calendar_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bucket start of every stored minute at nine granularities in six zones."""
    _start(spark)
    return S.calendar_buckets(_partials(spark, tables_dir), CALENDAR_ZONES)


# DuckDB reference: every series name with the merge function its suffix implies.
LIST_SERIES_SQL = """
SELECT DISTINCT name,
       CASE WHEN suffix(name, '.min') THEN 'min' WHEN suffix(name, '.max') THEN 'max' ELSE 'sum' END AS merge_function
FROM interval_partials
"""


def list_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every series name with the merge function its name implies."""
    _start(spark)
    return S.list_series(_partials(spark, tables_dir), "")


# DuckDB reference: the series with rows committed by 2023-10-07 23:59 UTC.
SERIES_CATALOGUE_SQL = """
SELECT name,
       CASE WHEN suffix(name, '.min') THEN 'min' WHEN suffix(name, '.max') THEN 'max' ELSE 'sum' END AS merge_function,
       min(insert_ts) AS first_commit, TIMESTAMPTZ '2023-10-07 23:59:00+00' AS read_timestamp
FROM interval_partials
WHERE insert_ts <= TIMESTAMPTZ '2023-10-07 23:59:00+00'
GROUP BY name
"""


def series_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The series listed on 2023-10-08 from the catalogue of a store that was written in two batches, the later
    rows first."""
    _start(spark)
    path = f"{sess.new_work_folder(spark, 'catalogue')}/intervals"
    partials, early = _partials(spark, tables_dir), F.col("insert_ts") < F.lit(CATALOGUE_NOW)
    tables.store_intervals(partials.where(~early), path, "load-1")
    tables.store_intervals(partials.where(early), path, "load-2")
    return S.list_catalogue(tables.series_catalogue(spark, path, CATALOGUE_NOW))


# DuckDB reference: per count series and UTC day, the largest merged minute (NaN first, then the
# earliest minute on ties).
DAILY_PEAK_MINUTE_SQL = """
WITH merged AS (
    SELECT name, interval_ts, sum(value) AS value
    FROM interval_partials
    WHERE suffix(name, '.count')
    GROUP BY ALL
), ranked AS (
    SELECT name, date_trunc('day', timezone('UTC', interval_ts)) AS day_utc, interval_ts, value,
           row_number() OVER (PARTITION BY name, date_trunc('day', timezone('UTC', interval_ts))
                              ORDER BY isnan(value) DESC, value DESC, interval_ts) AS rn
    FROM merged
)
SELECT name, timezone('UTC', day_utc) AS day_start, value AS peak_value, interval_ts AS peak_minute
FROM ranked
WHERE rn = 1
"""


def daily_peak_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The busiest minute of each UTC day for every count series."""
    _start(spark)
    return S.daily_peak_minute(_partials(spark, tables_dir))


def series_granularity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """checkout.amount.sum in Europe/Berlin at every granularity and function."""
    _start(spark)
    return S.series_granularity_report(_partials(spark, tables_dir))


# Requests -------------------------------------------------------------------------------------------


def _requests(spark, tables_dir):
    return _table(spark, tables_dir, "series_requests")


def validate_series_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each series request with defaults filled in and its first problem, if any."""
    _start(spark)
    checked = Q.validate_series_requests(spark, _requests(spark, tables_dir))
    return checked.select("request_id", "time_zone", "granularity", "function", "error")


def cacheable_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each accepted request may be answered from stored settled results."""
    _start(spark)
    checked = Q.validate_series_requests(spark, _requests(spark, tables_dir))
    return Q.cacheable_requests(checked.where(F.col("error").isNull())).select("request_id", "cacheable")


def answer_series_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bucket values (or error) of every series request, from the partial rows."""
    _start(spark)
    return Q.answer_series_requests(spark, _requests(spark, tables_dir), _partials(spark, tables_dir))


def serve_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each accepted request's packed answer as of one minute before it was made."""
    _start(spark)
    return Q.serve_requests(spark, _requests(spark, tables_dir), _partials(spark, tables_dir))


def materialize_settled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settled daily, weekly and monthly buckets of every series as of 2024-04-01, stored by two runs: one a
    week earlier, and one that adds what has settled or changed since."""
    _start(spark)
    path = f"{sess.new_work_folder(spark, 'settled')}/settled"
    partials = _partials(spark, tables_dir)
    for now in (SETTLE_NOW - dt.timedelta(days=7), SETTLE_NOW):
        settled.update_settled(spark, partials, path, now)
    return settled.read_settled(spark, path)


def interval_values_with_settled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers to the UTC and Denver requests reusing stored settled buckets."""
    _start(spark)
    zones = ["UTC", "America/Denver"]
    path = f"{sess.new_work_folder(spark, 'settled')}/settled"
    partials = _partials(spark, tables_dir)
    settled.update_settled(
        spark, partials, path, SETTLED_REQUEST_NOW, zones=zones, granularities=cal.GRANULARITIES, functions=cal.AGG_FUNCTIONS
    )
    requests = _requests(spark, tables_dir)
    effective_zone = F.when(F.col("time_zone").isNull() | (F.col("time_zone") == ""), "UTC").otherwise(F.col("time_zone"))
    requests = requests.where(effective_zone.isin(*zones))
    return settled.answers_with_settled(spark, requests, partials, path, requested_at=SETTLED_REQUEST_NOW)


# Streams --------------------------------------------------------------------------------------------


def ingest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ingest stream over the messages table, run until all present input is processed."""
    from eventide.streaming.jobs import StreamFolders, ingest_stream_results, start_ingest_stream

    _start(spark)
    root = sess.new_work_folder(spark, "ingest-stream")
    folders = StreamFolders(f"{root}/stream")
    query = start_ingest_stream(
        spark, f"{tables_dir.rstrip('/')}/messages.parquet", IngestOutputs(root), folders, available_now=True
    )
    query.awaitTermination()
    return ingest_stream_results(spark, folders)


def rollup_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the messages, then run the rollup stream over the republished topic until it is drained,
    and return the interval store merged per minute."""
    from eventide.streaming.jobs import StreamFolders, start_rollup_stream

    _start(spark)
    outputs, _ = _ingest(spark, tables_dir, "rollup-stream")
    store = f"{outputs.root}/intervals"
    rules = R.normalize_rollup_rules(_rules(spark, tables_dir))
    query = start_rollup_stream(
        spark, outputs.republished, rules, store, StreamFolders(f"{outputs.root}/rollup-stream"), available_now=True
    )
    query.awaitTermination()
    return R.merged_series(tables.read_intervals(spark, store).select("name", "interval_ts", "value"))


def attribute_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly median, 95th and 99th percentile of every attribute with a rollup rule, from daily summaries."""
    _start(spark)
    path = sess.new_work_folder(spark, "attribute-percentiles")
    values = percentiles.attribute_values(_valid_events(spark, tables_dir), _rules(spark, tables_dir))
    percentiles.write_daily_summaries(values, path)
    week = F.to_date(F.trunc("day", "week")).alias("week_start")
    return percentiles.percentiles(percentiles.read_daily_summaries(spark, path), week)


# DuckDB reference: each attribute's commonest kind of value per event type, and how many values are of it or not.
EVENT_TYPE_TABLES_SQL = """
WITH fields AS (
    SELECT row_number() OVER () AS row_id, type, attributes FROM stored_events
), elements AS (
    SELECT row_id, type, unnest(range(1, len(attributes) + 1)) AS position, unnest(attributes) AS a FROM fields
), valued AS (
    SELECT row_id, type, position, a.key AS key, CASE
        WHEN a.bool_value IS NOT NULL THEN 1 WHEN a.int_value IS NOT NULL THEN 2 WHEN a.float_value IS NOT NULL THEN 3
        WHEN a.string_value IS NOT NULL THEN 4 WHEN a.bytes_value IS NOT NULL THEN 5
        WHEN a.timestamp_value IS NOT NULL THEN 6 WHEN a.duration_value IS NOT NULL THEN 7 END AS kind
    FROM elements
), kept AS (
    SELECT type, key, arg_max(kind, position) AS kind FROM valued
    WHERE key IS NOT NULL AND kind IS NOT NULL GROUP BY row_id, type, key
), counted AS (
    SELECT type, key, kind, count(*) AS n FROM kept GROUP BY type, key, kind
), ranked AS (
    SELECT *, first_value(kind) OVER (PARTITION BY type, key ORDER BY n DESC, kind) AS chosen FROM counted
)
SELECT type, key,
       ['bool_value', 'int_value', 'float_value', 'string_value', 'bytes_value', 'timestamp_value', 'duration_value'][chosen],
       CAST(sum(n) FILTER (kind = chosen OR chosen = 3 AND kind = 2) AS BIGINT),
       CAST(coalesce(sum(n) FILTER (NOT (kind = chosen OR chosen = 3 AND kind = 2)), 0) AS BIGINT)
FROM ranked GROUP BY type, key, chosen
"""


def event_type_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write one table with typed attribute columns for each event type; the columns, and how well values fit."""
    _start(spark)
    path = sess.new_work_folder(spark, "event-type-tables")
    columns = type_tables.write_type_tables(spark, _table(spark, tables_dir, "stored_events"), path)
    return columns.select("event_type", "attribute", "kind", "filled", "misfits")


# DuckDB reference: for each commit date, the daily values it touched, after and before it.
DAILY_VALUE_CHANGES_SQL = """
WITH rows AS (
    SELECT name, CAST(timezone('UTC', interval_ts) AS DATE) AS day, CAST(timezone('UTC', insert_ts) AS DATE) AS run_day, value
    FROM interval_partials
), runs AS (
    SELECT DISTINCT run_day, name, day FROM rows
), merged AS (
    SELECT u.run_day, u.name, u.day, CASE WHEN bool_or(isnan(r.value)) THEN 'nan'::DOUBLE
        WHEN u.name LIKE '%.min' THEN min(r.value) WHEN u.name LIKE '%.max' THEN max(r.value) ELSE sum(r.value) END AS value
    FROM runs u JOIN rows r ON r.name = u.name AND r.day = u.day AND r.run_day <= u.run_day
    GROUP BY u.run_day, u.name, u.day
)
SELECT run_day, name, day, value, lag(value) OVER (PARTITION BY name, day ORDER BY run_day) FROM merged
"""


def daily_value_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily values of every series that each day's newly committed rows added or changed."""
    _start(spark)
    path = sess.new_work_folder(spark, "value-changes")
    partials = _partials(spark, tables_dir)
    last = partials.agg(F.to_date(F.max("insert_ts"))).first()[0]
    if last:
        value_changes.publish_changes(spark, partials, path, last)
    return value_changes.read_changes(spark, path).select("run_day", "name", "day", "value", "previous")
