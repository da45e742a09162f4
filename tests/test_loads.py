"""Decoding raw topics, typed loads, merges and stage counts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from relayform.operators import convert as C
from relayform.plans import records as RP
from relayform.sources.topics import RAW_SCHEMA, decode_messages, read_messages, table_path

ID = ["topic", "partition", "offset"]


def test_decode_messages(spark):
    ts = dt.datetime(2026, 11, 2, tzinfo=dt.timezone.utc)
    # made-up byte strings: valid text, a cut multi-byte sequence, Latin-1, BOM, NUL, empty, null
    values = [b"<a>\xc3\xa9</a>", b"<a>\xc3</a>", b"caf\xe9", b"\xef\xbb\xbf<a/>", b"a\x00b", b"", None]
    rows = [(b"k", v, "t", 0, i, ts, 0, None) for i, v in enumerate(values)]
    out = decode_messages(spark.createDataFrame(rows, RAW_SCHEMA)).orderBy("offset").collect()
    got = [r.value for r in out]
    assert got[0] == "<a>é</a>"
    assert got[1].startswith("<a>\ufffd") and got[1].endswith("</a>")
    assert got[2].startswith("caf\ufffd")
    assert got[3] == "\ufeff<a/>"
    assert got[4] == "a\x00b"
    assert got[5] == ""
    assert got[6] is None
    assert all(r.key == "k" for r in out)


def test_raw_topic_quarantine_keeps_original_bytes(spark, small):
    base = tempfile.mkdtemp(prefix="relayform-raw-")
    from relayform.streaming import convert_stream as CS

    job = CS.StreamJob("raw-test", table_path(small, "raw_records"), C.xml_to_json(),
                       os.path.join(base, "sink"), os.path.join(base, "ckpt"), raw=True)
    CS.run_available(spark, job)
    out = CS.sink_output(spark, job.sink)
    quarantine = CS.sink_quarantine(spark, job.sink, raw=True)
    stored = read_messages(spark, job.source, raw=True)
    assert out.count() + quarantine.count() == stored.count()
    original = stored.select(*ID, F.col("value").alias("orig")).dropDuplicates(ID)
    assert quarantine.join(original, ID).filter(~F.col("raw_value").eqNullSafe(F.col("orig"))).count() == 0


def test_payment_loads_account_for_every_row(spark, small):
    table = RP.payments_xml_to_table(spark, small)
    src = read_messages(spark, table_path(small, "payment_messages")).filter(F.col("topic") == "pay.xml.in")
    typed = RP.xml_to_records(spark, small)
    accepted = typed.filter(~F.col("bad") & F.col("id").isNotNull())
    assert table.count() == accepted.count()
    nulls = src.filter(F.col("value").isNull()).count()
    assert accepted.count() + typed.filter("bad").count() + nulls == src.count()
    assert table.filter(F.col("amount").isNull() | F.col("id").isNull()).count() == 0


def test_upsert_is_idempotent_and_takes_the_latest(spark, small):
    folder = tempfile.mkdtemp(prefix="relayform-up-")
    accepted = RP.accepted_payments(spark, small)
    first = RP.merge_payments(spark, accepted, folder, 0)
    snapshot = sorted(tuple(r) for r in first.collect())
    again = RP.merge_payments(spark, accepted, folder, 0)
    assert sorted(tuple(r) for r in again.collect()) == snapshot
    rows = accepted.collect()
    latest = {}
    for r in rows:
        key = (r.timestamp, r.topic, r.partition, r.offset)
        if r.id not in latest or key > latest[r.id][0]:
            latest[r.id] = (key, r.amount)
    got = {r.id: r for r in first.collect()}
    assert set(got) == set(latest)
    for pid, (key, amount) in latest.items():
        assert (got[pid].timestamp, got[pid].topic, got[pid].partition, got[pid].offset) == key
        assert got[pid].amount == amount
        assert got[pid].records == sum(1 for r in rows if r.id == pid)
    # a new batch with the same records counts them again
    third = RP.merge_payments(spark, accepted, folder, 1)
    assert {r.id: r.records for r in third.collect()} == {pid: 2 * r.records for pid, r in got.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_decode_matches_python_utf8_replacement(spark, data_root, scale):
    import re

    import pyarrow.parquet as pq

    from relayform.plans import conversions as P

    def collapse(text):
        return None if text is None else re.sub("\ufffd+", "\ufffd", text)

    table = pq.read_table(os.path.join(data_root, scale, "raw_records.parquet")).to_pylist()
    expected = sorted(
        ((r["topic"], r["partition"], r["offset"],
          collapse(None if r["key"] is None else r["key"].decode("utf-8", "replace")),
          collapse(None if r["value"] is None else r["value"].decode("utf-8", "replace"))) for r in table),
        key=repr,
    )
    got = sorted(((r.topic, r.partition, r.offset, collapse(r.key), collapse(r.value))
                  for r in P.decode_raw_messages(spark, os.path.join(data_root, scale)).collect()), key=repr)
    assert got == expected


@pytest.mark.parametrize("load", [RP.payments_xml_to_table, RP.payments_json_to_table])
def test_second_payment_load_appends(spark, small, tmp_path, load):
    folder = str(tmp_path / "payments")
    first = load(spark, small, folder).count()
    assert first and load(spark, small, folder).count() == 2 * first
    assert load(spark, small, folder, batch_id=1).count() == 2 * first  # replaces the second batch


def test_orders_land_in_table_or_quarantine(spark, small, tmp_path):
    folder = str(tmp_path / "orders")
    rows = RP.xml_orders_to_records(spark, small, folder)
    source = read_messages(spark, table_path(small, "xml_messages"))
    table = RP.loaded_table(spark, folder, [*ID, "order_id", "lines"])
    held = RP.loaded_quarantine(spark, folder)
    assert rows.count() == source.count()
    assert table.count() + held.count() + source.filter("value is null").count() == source.count()
    assert held.count() == rows.filter("bad").count() and held.filter("value is null").count() == 0
    assert table.filter("order_id is null").count() == 0
