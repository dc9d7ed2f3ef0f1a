"""Publishing outbox events: stamping, encoding and the ingest job accepting what was published."""

import datetime as dt

from pyspark.sql import functions as F
from eventide.plans.ingest import IngestOutputs, ingest_batch
from eventide.plans.publish import publish_outbox
from eventide.sources import tables

UTC = dt.timezone.utc


def outbox(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/sf0.001/outbox.parquet").select("outbox_id", "type", "customer", "attributes")


def test_published_messages_are_accepted_by_ingest(spark, data_dir, workdir):
    box = outbox(spark, data_dir)
    now = dt.datetime(2024, 3, 1, 0, 0, 0, 120999, tzinfo=UTC)
    published = publish_outbox(spark, box, f"{workdir}/log", f"{workdir}/topic", "b1", now=now)
    rows = published.collect()
    assert len(rows) == box.count()
    assert len({r["event_id"] for r in rows}) == len(rows) == len({r["message_id"] for r in rows})
    for r in rows:
        assert len(r["event_id"]) == 36 and r["event_id"] == r["event_id"].lower()
        assert r["headers"] == {"event.id": r["event_id"], "event.timestamp": "2024-03-01T00:00:00.120Z"}
        assert r["source"] == "publisher"
    result = ingest_batch(spark, tables.read_messages(spark, f"{workdir}/topic"), IngestOutputs(f"{workdir}/ingest"), "b1")
    assert result.where(F.col("error").isNotNull()).count() == 0
    assert result.count() == len(rows)
    # Publishing the same batch again reuses its log: same ids, nothing new in the topic.
    again = publish_outbox(spark, box, f"{workdir}/log", f"{workdir}/topic", "b1", now=now)
    assert sorted(r["event_id"] for r in again.collect()) == sorted(r["event_id"] for r in rows)
    assert tables.read_messages(spark, f"{workdir}/topic").count() == len(rows)
