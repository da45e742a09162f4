"""How late records arrive, to choose a watermark delay."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relayform.operators.slices import SLICE, in_slices
from relayform.sources.topics import RECORD_ID


def record_lateness(records: DataFrame, folder: str) -> DataFrame:
    """``topic, partition, offset, late_micros`` of every record, stored copies counted once.

    A record is late by how far its timestamp lies behind the greatest one at its offset or
    before, in its topic partition.  That running maximum spans a whole partition, which can
    be a large share of a topic: it is worked out in slices of offsets, and the maximum of
    the slices before is added to each.
    """
    once = records.select(*RECORD_ID, F.unix_micros("timestamp").alias("at")).dropDuplicates(RECORD_ID)
    dealt = in_slices(once, RECORD_ID, folder)
    here = ["topic", "partition"]
    # A row for each slice of each topic partition.
    so_far = Window.partitionBy(*here).orderBy("begin").rowsBetween(Window.unboundedPreceding, -1)
    slices = dealt.groupBy(SLICE, *here).agg(F.min("offset").alias("begin"), F.max("at").alias("top"))
    before = slices.select(SLICE, *here, F.max("top").over(so_far).alias("before"))
    running = F.max("at").over(Window.partitionBy(SLICE, *here).orderBy("offset").rowsBetween(Window.unboundedPreceding, 0))
    joined = dealt.withColumn("running", running).join(before, [SLICE, *here])
    return joined.select(*RECORD_ID, (F.greatest("running", "before") - F.col("at")).alias("late_micros"))


def late_by_delay(lateness: DataFrame, minutes: list[int]) -> DataFrame:
    """For each topic and candidate delay, how many records are later than that."""
    delays = [F.count_if(F.col("late_micros") > m * 60_000_000).alias(f"late_{m}") for m in minutes]
    topics = lateness.groupBy("topic").agg(F.count(F.lit(1)).alias("records"), F.max("late_micros").alias("most"), *delays)
    each = F.explode(F.array(*(F.struct(F.lit(m).alias("delay_minutes"), F.col(f"late_{m}").alias("late_records")) for m in minutes)))
    return topics.select("topic", "records", "most", each.alias("d")).select(
        "topic", "d.delay_minutes", "records", "d.late_records", (F.col("d.late_records") / F.col("records")).alias("late_share"),
        (F.col("most") / 1_000_000).alias("max_lateness_seconds"),
    )
