"""Continuous conversion in which a record delivered several times leaves once.

A stream's own deduplication keeps a row of state for every record ever seen.  Offsets
are numbers, so here what was seen is a bitmap for every 32,768 offsets of a topic
partition: a bit for each.  Each micro-batch writes the bitmaps of its new records under
its batch id, beside its output; every hundredth also merges all bitmaps before it.

A batch that is repeated after a failure looks only at bitmaps of earlier batches, so it
finds the same new records and replaces its own output.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relayform.functions.numbers import bit_at
from relayform.operators.policy import route
from relayform.sources.sinks import append_batch, read_stored
from relayform.sources.topics import RECORD_ID, read_message_stream
from relayform.streaming.convert_stream import StreamJob

BLOCK = ["topic", "partition", "bucket"]
SEEN = "topic string, partition int, bucket long, bits binary, batch_id long"
MERGE_EVERY = 100


def seen_before(spark: SparkSession, folder: str, batch_id: int) -> DataFrame:
    """Bitmaps of the offsets seen in batches before ``batch_id``; a block may have several."""
    whole, last = os.path.join(folder, "merged"), (batch_id - 1) // MERGE_EVERY * MERGE_EVERY
    merged = read_stored(spark, whole, SEEN).filter(F.col("batch_id") == last)
    since = read_stored(spark, os.path.join(folder, "batches"), SEEN).filter((F.col("batch_id") >= max(last, 0)) & (F.col("batch_id") < batch_id))
    return merged.unionByName(since).drop("batch_id")


def new_records(batch: DataFrame, seen: DataFrame) -> DataFrame:
    """One copy of each record of ``batch`` that ``seen`` doesn't hold, with its ``bucket``."""
    placed = batch.withColumn("bucket", F.bitmap_bucket_number("offset"))
    blocks = seen.join(placed.select(*BLOCK).distinct(), BLOCK, "left_semi").groupBy(*BLOCK).agg(F.bitmap_or_agg("bits").alias("bits"))
    # Records seen before leave first, so only new ones are shuffled to find their copies.
    marked = placed.join(blocks, BLOCK, "left")
    fresh = marked.filter(F.coalesce(bit_at(F.col("bits"), F.bitmap_bit_position("offset")), F.lit(0)) == 0).drop("bits")
    return fresh.dropDuplicates(RECORD_ID)


def run_once_each(spark: SparkSession, job: StreamJob) -> None:
    """Convert everything that waits at the job's source and stop.

    The sink holds each record once, however often and in whatever order it was delivered;
    ``job.checkpoint`` holds the progress and, in ``seen``, the bitmaps.
    """
    folder = os.path.join(job.checkpoint, "seen")

    def take(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        seen = seen_before(session, folder, batch_id)
        fresh = new_records(batch, seen)
        routed = route(fresh, job.conversion, job.policy)
        append_batch(routed.drop("bucket"), job.sink, batch_id)
        marks = batch.withColumn("bucket", F.bitmap_bucket_number("offset")).groupBy(*BLOCK)
        marks = marks.agg(F.bitmap_construct_agg(F.bitmap_bit_position("offset")).alias("bits"))
        append_batch(marks, os.path.join(folder, "batches"), batch_id)
        if batch_id and batch_id % MERGE_EVERY == 0:
            merged = seen.groupBy(*BLOCK).agg(F.bitmap_or_agg("bits").alias("bits"))
            append_batch(merged, os.path.join(folder, "merged"), batch_id)

    source = read_message_stream(spark, job.source, max_bytes_per_trigger=job.max_bytes_per_trigger)
    query = source.writeStream.foreachBatch(take).option("checkpointLocation", job.checkpoint).queryName(job.app_name).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
