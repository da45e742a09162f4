"""Continuous conversions whose stage counts outlive the process.

Progress reports reach a listener after a batch is committed, so a job that dies in between
loses their counts for good.  Here each micro-batch writes its counts beside its output,
under its batch id, before its progress is recorded.  A batch repeated after a failure
replaces both; totals over any number of stops and restarts equal what was read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relayform.operators import convert as C
from relayform.plans.jobs import run_batch
from relayform.plans.streams import BATCH_BYTES, job_folders
from relayform.sources.sinks import append_batch, read_stored
from relayform.sources.topics import read_message_stream, table_path
from relayform.streaming.convert_stream import StreamJob

_COUNTED = ("rows_in", "rows_out", "bad_rows", "null_values", "bytes_in", "bytes_out")
_COUNTS = "app_name string, stage string, " + ", ".join(f"{c} long" for c in _COUNTED)


def counts_folder(job: StreamJob) -> str:
    return os.path.join(job.checkpoint, "stage-counts")


def run_counted(spark: SparkSession, job: StreamJob) -> None:
    """Convert everything that waits at the job's source, keeping the counts of every batch, and stop."""

    def take(batch: DataFrame, batch_id: int) -> None:
        counts = run_batch(batch, job.conversion, job.policy, job.sink, batch_id)
        row = (job.app_name, job.conversion.stage, *(counts[c] for c in _COUNTED))
        append_batch(batch.sparkSession.createDataFrame([row], _COUNTS).coalesce(1), counts_folder(job), batch_id)

    source = read_message_stream(spark, job.source, max_bytes_per_trigger=job.max_bytes_per_trigger)
    query = source.writeStream.foreachBatch(take).option("checkpointLocation", job.checkpoint).queryName(job.app_name).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def batch_counts(spark: SparkSession, job: StreamJob) -> DataFrame:
    """The counts of every batch the job has finished: ``app_name, stage``, the counts and ``batch_id``."""
    return read_stored(spark, counts_folder(job), _COUNTS + ", batch_id long")


def stream_stage_totals(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Stream the XML, JSON and envelope topics through their conversions; return each job's totals.

    One row for each application: its stage, how many batches it has finished since it first
    ran, and the counts over all of them.  A later run with the same ``folder`` converts
    what arrived since and adds to the totals.  Batches without rows don't count, so a topic
    that never had a row has no totals.
    """
    totals = None
    for table, conversion in (("xml_messages", C.xml_to_json()), ("json_messages", C.json_to_xml(any_depth=True)), ("mq_envelopes", C.envelope_to_json())):
        app_name = f"counted-{conversion.stage}"
        job = StreamJob(app_name, table_path(tables, table), conversion, *job_folders(spark, app_name, folder and os.path.join(folder, app_name)),
                        policy="quarantine", max_bytes_per_trigger=BATCH_BYTES)
        run_counted(spark, job)
        counts = batch_counts(spark, job)
        totals = counts if totals is None else totals.unionByName(counts)
    return totals.filter("rows_in > 0").groupBy("app_name", "stage").agg(F.count("*").alias("batches"), *(F.sum(c).alias(c) for c in _COUNTED))
