"""Redelivered records leave a stream once."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from helpers import frame
from relayform.operators import convert as C
from relayform.sources.topics import read_messages, table_path
from relayform.streaming import convert_stream as S
from relayform.streaming import deliver_once as D


def job(tmp_path, **more):
    return S.StreamJob("once", str(tmp_path / "landing"), C.xml_to_json(), str(tmp_path / "sink"), str(tmp_path / "checkpoint"), **more)


def test_overlapping_deliveries(spark, small, tmp_path, monkeypatch):
    monkeypatch.setattr(D, "MERGE_EVERY", 2)  # so that bitmaps are merged on the way
    stored = read_messages(spark, table_path(small, "xml_messages"))
    once = C.convert(stored.dropDuplicates(["topic", "partition", "offset"]), C.xml_to_json())
    good, bad = (once.filter(F.col("bad") == b).count() for b in (False, True))
    for k in (3, 1, 3, 0, 2, 4):
        part = stored.filter(f"crc32(binary(string(offset))) % 4 = {k}") if k < 4 else stored
        part.write.mode("append").parquet(str(tmp_path / "landing"))
        D.run_once_each(spark, job(tmp_path))
    out = S.sink_output(spark, str(tmp_path / "sink"))
    expected = once.filter(~F.col("bad")).select(out.columns)
    assert out.count() == good and out.exceptAll(expected).isEmpty()
    quarantine = S.sink_quarantine(spark, str(tmp_path / "sink"))
    assert quarantine.count() == bad and quarantine.filter("reason is null or value is null").isEmpty()
    # A bit for each offset: the last merge has one row for each block, whatever was delivered.
    merged = spark.read.parquet(str(tmp_path / "checkpoint" / "seen" / "merged")).filter("batch_id = 4")
    assert merged.count() == merged.select(*D.BLOCK).distinct().count()


@pytest.mark.parametrize("offsets", [[0, 1, 2], [32767, 32768, 32769, 65536, 65537], [10**15, 10**15 + 7, 0]])
def test_bits_tell_offsets_apart(spark, offsets):
    random.Random(1).shuffle(offsets)
    rows = frame(spark, ["<a/>"] * len(offsets)).withColumn("offset", F.element_at(F.array(*map(F.lit, offsets)), (F.col("offset") + 1).cast("int")).cast("long"))
    for kept in offsets:
        first = rows.filter(F.col("offset") == kept).withColumn("bucket", F.bitmap_bucket_number("offset"))
        seen = first.groupBy(*D.BLOCK).agg(F.bitmap_construct_agg(F.bitmap_bit_position("offset")).alias("bits"))
        assert {r.offset for r in D.new_records(rows, seen).collect()} == set(offsets) - {kept}


def test_a_repeated_batch_changes_nothing(spark, tmp_path):
    """As after a failure between writing a batch and recording its progress."""
    frame(spark, ["<a/>", "<b/>"]).write.parquet(str(tmp_path / "landing"))
    D.run_once_each(spark, job(tmp_path))
    frame(spark, ["<a/>", "<b/>", "<c/>"]).write.mode("append").parquet(str(tmp_path / "landing"))
    D.run_once_each(spark, job(tmp_path))
    for name in ("1", ".1.crc"):
        (tmp_path / "checkpoint" / "commits" / name).unlink()
    D.run_once_each(spark, job(tmp_path))
    assert sorted(r.value for r in S.sink_output(spark, str(tmp_path / "sink")).collect()) == ['{"a":""}', '{"b":""}', '{"c":""}']


def test_records_seen_before_leave_before_copies_are_sought(spark):
    """Seeking copies shuffles whole records, so it comes last in the plan, which is printed from the end."""
    batch = frame(spark, ["<a/>"])
    plan = D.new_records(batch, spark.createDataFrame([], D.SEEN).drop("batch_id"))._jdf.queryExecution().analyzed().toString()
    assert 0 <= plan.index("Deduplicate") < plan.index("Join")
