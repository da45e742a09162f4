"""Streaming jobs: stream equals batch, restarts, quarantine, policies."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from helpers import frame
from relayform.operators import convert as C
from relayform.operators.policy import route
from relayform.plans import conversions as P
from relayform.sources.sinks import append_batch, read_batches
from relayform.sources.topics import read_messages, table_path
from relayform.streaming import convert_stream as CS

ID = ["topic", "partition", "offset"]


def multiset(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_quarantine_and_output_hold_each_row_once(spark, small):
    base = tempfile.mkdtemp(prefix="relayform-q-")
    job = CS.StreamJob("q-test", table_path(small, "mq_envelopes"), C.envelope_to_json(),
                       os.path.join(base, "sink"), os.path.join(base, "ckpt"))
    metrics = CS.run_available(spark, job)
    out = CS.sink_output(spark, job.sink)
    quarantine = CS.sink_quarantine(spark, job.sink)
    stored = read_messages(spark, job.source)
    assert out.count() + quarantine.count() == stored.count()
    assert quarantine.filter(F.col("reason").isNull()).count() == 0
    # quarantined rows keep their original value
    orig = stored.select(*ID, F.col("value").alias("orig")).dropDuplicates(ID)
    assert quarantine.join(orig, ID).filter(~F.col("value").eqNullSafe(F.col("orig"))).count() == 0
    assert metrics["rows_in"] == stored.count()
    assert metrics["bad_rows"] == quarantine.count()


def test_restart_from_checkpoint_adds_only_new_rows(spark, small):
    base = tempfile.mkdtemp(prefix="relayform-r-")
    landing = os.path.join(base, "landing")
    stored = read_messages(spark, table_path(small, "json_messages"))
    # two deliveries of the stored rows, split by partition number
    first, second = stored.filter("partition < 4"), stored.filter("partition >= 4")
    job = CS.StreamJob("restart-test", landing, C.json_to_xml(), os.path.join(base, "sink"), os.path.join(base, "ckpt"))
    first.write.parquet(landing)
    CS.run_available(spark, job)
    n1 = CS.read_sink(spark, job.sink).count()
    assert n1 == first.count()
    second.write.mode("append").parquet(landing)
    CS.run_available(spark, job)
    CS.run_available(spark, job)
    committed = CS.read_sink(spark, job.sink)
    assert committed.count() == stored.count()
    one_run = C.convert(stored, C.json_to_xml())
    expected = one_run.select(*ID, F.when(~F.col("bad"), F.col("value")).alias("v"))
    got = committed.select(*ID, F.when(F.col("route") == "output", F.col("value")).alias("v"))
    assert multiset(got, ID + ["v"]) == multiset(expected, ID + ["v"])


def test_write_messages_replay_and_append(spark, small):
    folder = os.path.join(tempfile.mkdtemp(prefix="relayform-w-"), "topic")
    src = read_messages(spark, table_path(small, "json_messages"))
    append_batch(src, folder, 0)
    append_batch(src, folder, 0)
    cols = ["key", "value", "topic", "partition", "offset", "timestamp", "headers"]
    assert multiset(read_batches(spark, folder), cols) == multiset(src, cols)
    append_batch(src, folder, 1)
    assert read_batches(spark, folder).count() == 2 * src.count()


def test_skip_policy_counts_and_drops(spark):
    # the second document is deliberately truncated, made up for the test
    df = frame(spark, ["<a>1</a>", "<a>", None, "<b/>"])
    obs = Observation("skip")
    out = route(df, C.xml_to_json(), "skip", observe=obs).collect()
    assert sorted(r.offset for r in out) == [0, 2, 3]
    assert obs.get["bad_rows"] == 1 and obs.get["rows_in"] == 4 and obs.get["null_values"] == 1


def test_unknown_policy_is_refused(spark):
    with pytest.raises(ValueError):
        route(frame(spark, ["<a/>"]), C.xml_to_json(), "ignore")


def test_read_refuses_other_schemas(spark, small):
    from relayform.sources.topics import SchemaMismatch

    with pytest.raises(SchemaMismatch):
        read_messages(spark, table_path(small, "orders"))
    with pytest.raises(SchemaMismatch):
        read_messages(spark, table_path(small, "xml_messages"), raw=True)


def test_app_runs_one_configured_job(spark, small):
    from relayform.plans.app import start_from

    base = tempfile.mkdtemp(prefix="relayform-app-")
    env = {
        "MODE": "JSON_TO_XML",
        "XML_OUTER_NODE": "orderMessage",
        "INPUT_KAFKA_TOPIC": table_path(small, "json_messages"),
        "OUTPUT_KAFKA_TOPIC": os.path.join(base, "out"),
        "APP_NAME": "app-test-" + os.path.basename(base),
        "BAD_RECORDS": "quarantine",
        "TRIGGER": "available-now",
    }
    query = start_from(spark, env)
    query.awaitTermination()
    assert query.exception() is None
    out = CS.sink_output(spark, env["OUTPUT_KAFKA_TOPIC"])
    expected = P.json_to_xml_wrapped(spark, small).filter(~F.col("bad"))
    cols = ["key", "topic", "partition", "offset", "value"]
    assert multiset(out, cols) == multiset(expected, cols)


def test_app_refuses_invalid_outer_node(spark, small):
    from relayform.plans.app import start_from

    with pytest.raises(ValueError):
        start_from(spark, {"MODE": "jsonToXml", "XML_OUTER_NODE": " batch "})


def test_kafka_rows_route_and_keep_original_bytes(spark):
    import datetime as dt

    from relayform.sources.topics import RAW_SCHEMA

    ts = dt.datetime(2026, 11, 2, tzinfo=dt.timezone.utc)
    # raw records made up for the test; the second is truncated on purpose
    rows = [(b"k1", b"<a>1</a>", "in", 0, 1, ts, 0, [{"key": "b3", "value": b"t-s-1"}]),
            (b"k2", b"<a>\xff", "in", 0, 2, ts, 0, None)]
    job = CS.StreamJob("kafka-rows", "unused", C.xml_to_json(), "unused", "unused")
    out = CS.kafka_rows(spark.createDataFrame(rows, RAW_SCHEMA), job, "out", "out.quarantine").collect()
    assert [r.topic for r in out] == ["out", "out.quarantine"]
    assert bytes(out[0].value) == b'{"a":"1"}' and bytes(out[1].value) == b"<a>\xff"
    assert bytes(out[0].key) == b"k1" and out[0].headers[0]["key"] == "b3"


def test_continuous_run_resumes_after_backfill(spark, small):
    base = tempfile.mkdtemp(prefix="relayform-bf-")
    landing = os.path.join(base, "landing")
    stored = read_messages(spark, table_path(small, "xml_messages"))
    # two deliveries of the stored rows, split by partition number
    stored.filter("partition < 6").write.parquet(landing)
    job = CS.StreamJob("backfill-test", landing, C.xml_to_json(), os.path.join(base, "sink"), os.path.join(base, "ckpt"))
    CS.run_available(spark, job)
    first = CS.read_sink(spark, job.sink).count()
    assert first == stored.filter("partition < 6").count()
    stored.filter("partition >= 6").write.mode("append").parquet(landing)
    query = CS.start(spark, job, available_now=False, processing_time="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    committed = CS.read_sink(spark, job.sink)
    assert committed.count() == stored.count()
    assert committed.groupBy(*ID).count().filter("count > 1").count() == stored.groupBy(*ID).count().filter("count > 1").count()
