"""Laws that hold on the small tables with nulls, repeated rows and repeated keys."""

import math

from pyspark.sql import functions as F

from eventide.operators import ingest as ops
from eventide.operators import rollup as R
from eventide.operators import series as S
from eventide.plans.ingest import stage_batch


def test_ingest_laws_on_odd_messages(spark, data_dir):
    messages = spark.read.parquet(f"{data_dir}/odd/messages.parquet")
    staged = stage_batch(messages).cache()
    kept = staged.count()
    assert kept <= messages.select("message_id").distinct().count()
    assert staged.select("message_id").distinct().count() == kept
    valid = ops.valid_only(staged).count()
    assert valid + ops.invalid_only(staged).count() == kept
    assert ops.dead_letter_rows(staged, None).count() == kept - valid
    keys = messages.select(ops.dedup_key().alias("k")).distinct().count()
    assert kept == keys
    events = ops.valid_only(staged).select(*ops.event_columns("event"), "publish_time")
    rules = R.normalize_rollup_rules(spark.read.parquet(f"{data_dir}/odd/rollup_rules.parquet"))
    counts = R.rollup_count(R.measurements(events, rules))
    assert counts.agg(F.sum("value")).first()[0] == valid
    staged.unpersist()


def test_merge_laws_on_odd_partials(spark, data_dir):
    partials = spark.read.parquet(f"{data_dir}/odd/interval_partials.parquet")
    merged = S.merge_partials(partials)
    assert merged.agg(F.sum("partials")).first()[0] == partials.count()
    assert merged.count() == partials.select("name", "interval_ts").distinct().count()
    groups = {}
    for r in partials.select("name", "interval_ts", "value").collect():
        groups.setdefault((r["name"], r["interval_ts"]), []).append(r["value"])
    for r in merged.collect():
        values = groups[(r["name"], r["interval_ts"])]
        if any(math.isnan(v) for v in values):
            assert math.isnan(r["value"])
            continue
        name = r["name"]
        want = min(values) if name.endswith(".min") else max(values) if name.endswith(".max") else math.fsum(values)
        assert math.isclose(r["value"], want, rel_tol=1e-9, abs_tol=1e-9)
