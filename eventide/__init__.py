"""eventide: event ingest, per-minute rollups and calendar time-series queries on Spark.

The package is a set of ``DataFrame -> DataFrame`` functions plus a few jobs that write tables:

* ``eventide.operators.ingest``   deduplicate, decode, validate and route bus messages
* ``eventide.operators.rollup``   per-minute count / sum / min / max partial intervals
* ``eventide.operators.series``   merge partials and bucket series in any time zone
* ``eventide.operators.requests`` check, answer and cache batches of series requests
* ``eventide.sources.tables``     read, write, scan, expire and export the tables
* ``eventide.plans``              end-to-end batch jobs and reports
* ``eventide.streaming``          the same jobs as checkpointed Structured Streaming queries
"""

__version__ = "0.1.0"
