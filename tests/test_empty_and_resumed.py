"""Jobs that find nothing to write, and jobs that go on where an earlier run stopped."""

from __future__ import annotations

import os

import pytest

from helpers import frame
from relayform.sources.topics import RAW_SCHEMA, table_path

TOPICS = ["xml_messages", "json_messages", "mq_envelopes", "payment_messages"]
#: 0 or 1, to split a topic's records in two.
HALF = "crc32(binary(string(offset))) % 2"


@pytest.fixture
def tables(spark, small, tmp_path):
    """Message tables without any row, and the stored converter jobs."""
    for name in TOPICS:
        frame(spark, []).write.parquet(table_path(str(tmp_path), name))
    spark.createDataFrame([], RAW_SCHEMA).write.parquet(table_path(str(tmp_path), "raw_records"))
    spark.read.parquet(table_path(small, "converter_jobs")).write.parquet(table_path(str(tmp_path), "converter_jobs"))
    return str(tmp_path)


def test_backlog_runs_in_batches_of_bounded_size(spark, tmp_path):
    from relayform.operators import convert as C
    from relayform.streaming import convert_stream as CS

    landing = str(tmp_path / "landing")
    frame(spark, [f"<a>{i}</a>" for i in range(60)]).repartition(6).write.parquet(landing)
    size = max(os.path.getsize(os.path.join(landing, f)) for f in os.listdir(landing) if f.endswith(".parquet"))
    job = CS.StreamJob("bounded", landing, C.xml_to_json(), str(tmp_path / "sink"), str(tmp_path / "checkpoint"), max_bytes_per_trigger=2 * size)
    CS.run_available(spark, job)
    assert CS.read_sink(spark, job.sink).count() == 60
    assert len([f for f in os.listdir(tmp_path / "checkpoint" / "commits") if not f.startswith(".")]) >= 3
