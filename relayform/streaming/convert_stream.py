"""Continuous topic-to-topic conversion with Structured Streaming.

One streaming query per job: read the stored topic (or a live Kafka topic)
with the declared frame schema, convert each record, route it to the
output or the quarantine, and append both routes in the same micro-batch
commit.  The checkpoint under the job's application name holds the source
progress and the sink's commit log, so a stopped job resumes where it
left off with no record lost or repeated, and ``availableNow`` turns the
same job into a bounded backfill that stops by itself.

Per-stage counts (rows, bad rows, nulls, bytes in and out) are gathered
by ``observe`` during the conversion and published with every progress
report as ``observedMetrics[stage]``.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from relayform.operators.convert import Conversion
from relayform.operators.policy import OUTPUT, QUARANTINE, route
from relayform.sources.sinks import read_stored, with_columns
from relayform.sources.topics import MESSAGE_SCHEMA, decode_messages, read_kafka_stream, read_message_stream

OUTPUT_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "headers"]
QUARANTINE_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "stage", "reason"]

#: What a sink folder holds: message frames with the outcome of the conversion.
SINK_SCHEMA = with_columns(MESSAGE_SCHEMA, raw_value="binary", job_name="string", stage="string", reason="string", route="string")


@dataclass(frozen=True)
class StreamJob:
    """One continuous conversion: source, conversion, sink folder and checkpoint."""

    app_name: str
    source: str
    conversion: Conversion
    sink: str
    checkpoint: str
    policy: str = "quarantine"
    raw: bool = False
    # Input of one micro-batch, in bytes: what bounds a backlog's first batch.
    max_bytes_per_trigger: int | None = None
    # Spread each micro-batch over the default parallelism before converting:
    # for sources stored as a few large files; adds a shuffle per batch.
    spread: bool = False


def routed_stream(spark: SparkSession, job: StreamJob) -> DataFrame:
    """The job's streaming frame: converted rows with ``route``, ``stage``, ``reason``."""
    src = read_message_stream(spark, job.source, raw=job.raw, max_bytes_per_trigger=job.max_bytes_per_trigger)
    if job.spread:
        src = src.repartition(spark.sparkContext.defaultParallelism)
    if job.raw:
        src = decode_messages(src.withColumn("raw_value", F.col("value")))
    routed = route(src, job.conversion, job.policy, observe=job.conversion.stage)
    if job.raw:
        routed = routed.withColumn("raw_value", F.when(F.col("route") == QUARANTINE, F.col("raw_value")))
    return routed


def start(spark: SparkSession, job: StreamJob, available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start the job; ``available_now`` processes what is stored, then stops."""
    writer = (
        routed_stream(spark, job)
        .writeStream.format("parquet")
        .option("path", job.sink)
        .option("checkpointLocation", job.checkpoint)
        .partitionBy("route")
        .outputMode("append")
        .queryName(job.app_name)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def kafka_rows(raw: DataFrame, job: StreamJob, output_topic: str, quarantine_topic: str) -> DataFrame:
    """Rows for a Kafka sink from a raw message frame: key, value, headers and destination topic.

    Each row goes to the output or the quarantine topic by its route;
    rejected rows leave with their original bytes, converted ones as UTF-8.
    """
    src = decode_messages(raw.withColumn("raw_value", F.col("value")))
    routed = route(src, job.conversion, job.policy, observe=job.conversion.stage)
    quarantined = F.col("route") == QUARANTINE
    dest = F.when(quarantined, F.lit(quarantine_topic)).otherwise(F.lit(output_topic))
    value = F.when(quarantined, F.col("raw_value")).otherwise(F.encode(F.col("value"), "UTF-8"))
    key = F.encode(F.col("key"), "UTF-8")
    return routed.select(key.alias("key"), value.alias("value"), "headers", dest.alias("topic"))


def start_kafka(
    spark: SparkSession,
    job: StreamJob,
    bootstrap_servers: str,
    output_topic: str,
    quarantine_topic: str,
    source_topic: str,
) -> StreamingQuery:
    """The same job between live topics (needs the Spark Kafka connector); at least once."""
    raw = read_kafka_stream(spark, bootstrap_servers, source_topic)
    return (
        kafka_rows(raw, job, output_topic, quarantine_topic)
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("checkpointLocation", job.checkpoint)
        .queryName(job.app_name)
        .start()
    )


class StageCounter(StreamingQueryListener):
    """Sums the observed stage counts of every progress report, per query run."""

    def __init__(self):
        self.totals: dict = {}
        self.last_batch: dict = {}

    def onQueryStarted(self, event):
        pass

    def onQueryProgress(self, event):
        progress = event.progress
        self.last_batch[str(progress.runId)] = progress.batchId
        for name, row in (progress.observedMetrics or {}).items():
            run = self.totals.setdefault((str(progress.runId), name), {})
            for k, v in row.asDict().items():
                run[k] = run.get(k, 0) + (v or 0)

    def onQueryIdle(self, event):
        pass

    def onQueryTerminated(self, event):
        pass

    def counts(self, query: StreamingQuery, stage: str, wait_seconds: float = 600.0) -> dict:
        """Counts of one run, once the listener has seen the run's last batch with counts.

        Progress events arrive asynchronously but in order, so having seen
        that batch means every earlier one has been added.  Raises
        ``TimeoutError`` rather than return partial counts.
        """
        reported = [p.batchId for p in query.recentProgress if stage in (p.observedMetrics or {})]
        if reported:
            deadline = time.monotonic() + wait_seconds
            while self.last_batch.get(str(query.runId), -1) < max(reported):
                if time.monotonic() > deadline:
                    raise TimeoutError(f"no progress report of the last batch of {stage} after {wait_seconds:.0f} s")
                time.sleep(0.05)
        return dict(self.totals.get((str(query.runId), stage), {}))


def run_available(spark: SparkSession, job: StreamJob) -> dict:
    """Run the job over everything stored, wait for it to stop, return summed stage counts."""
    counter = StageCounter()
    spark.streams.addListener(counter)
    try:
        query = start(spark, job, available_now=True)
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
        spark.streams.resetTerminated()
        return counter.counts(query, job.conversion.stage)
    finally:
        spark.streams.removeListener(counter)


def read_sink(spark: SparkSession, sink: str) -> DataFrame:
    """Everything the job committed to its sink folder (both routes); nothing before its first batch."""
    return read_stored(spark, sink, SINK_SCHEMA)


def sink_output(spark: SparkSession, sink: str) -> DataFrame:
    """The converted records a job committed, as a message frame."""
    return read_sink(spark, sink).filter(F.col("route") == OUTPUT).select(*OUTPUT_COLUMNS)


def sink_quarantine(spark: SparkSession, sink: str, raw: bool = False) -> DataFrame:
    """The quarantined records a job committed, original value and reason."""
    cols = QUARANTINE_COLUMNS + (["raw_value"] if raw else [])
    return read_sink(spark, sink).filter(F.col("route") == QUARANTINE).select(*cols)
