"""Bad-record policies and per-stage counts.

A conversion marks each record good or bad.  The policy says what a job
does with bad ones:

``fail``
    The default.  The first bad record raises inside the task
    (``raise_error``), the job aborts and its file commit never happens,
    so nothing is written.
``skip``
    Bad records are dropped; their number is counted while the job runs.
``quarantine``
    Bad records are kept, unchanged, with their stage and reason, on a
    separate route.

Routing is a column (``route``), not a second pass: a sink writes both
routes in one job (partitioned by route, or to a topic per route), so the
conversion runs once per record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relayform.operators.convert import Conversion, convert

POLICIES = ("fail", "skip", "quarantine")
OUTPUT = "output"
QUARANTINE = "quarantine"


def stage_metrics() -> list[Column]:
    """Aggregates gathered during a conversion (over a frame from ``convert(..., keep_original=True)``)."""
    bad = F.col("bad")
    return [
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(bad).alias("bad_rows"),
        F.count_if(F.col("original").isNull()).alias("null_values"),
        F.coalesce(F.sum(F.octet_length(F.col("original"))), F.lit(0)).cast("bigint").alias("bytes_in"),
        F.coalesce(F.sum(F.octet_length(F.when(~bad, F.col("value")))), F.lit(0)).cast("bigint").alias("bytes_out"),
    ]


def _fail_message(df: DataFrame, stage: str) -> Column:
    where = []
    for c in ("topic", "partition", "offset"):
        if c in df.columns:
            where += [F.lit(f" {c}="), F.coalesce(F.col(c).cast("string"), F.lit("null"))]
    return F.concat(F.lit(f"bad record in stage {stage}:"), *where, F.lit(": "), F.col("reason"))


def route(df: DataFrame, conversion: Conversion, policy: str = "fail", observe=None) -> DataFrame:
    """Convert ``df`` under ``policy``; add ``stage``, ``reason`` and ``route`` columns.

    Output rows carry the converted value; quarantined rows their original
    value.  ``observe`` (a name for streams, or a ``pyspark.sql.Observation``)
    attaches :func:`stage_metrics` to the conversion itself.
    """
    if policy not in POLICIES:
        raise ValueError(f"unknown bad-record policy {policy!r}; use one of {POLICIES}")
    conv = convert(df, conversion, keep_original=True)
    if observe is not None:
        conv = conv.observe(observe, *stage_metrics())
    bad = F.col("bad")
    if policy == "fail":
        # Tied to the row, not to its value: a later select of other columns fails as well.
        error = F.when(bad, F.raise_error(_fail_message(conv, conversion.stage)))
        routed = conv.filter(error.cast("string").isNull()).withColumn("route", F.lit(OUTPUT))
    elif policy == "skip":
        routed = conv.filter(~bad).withColumn("route", F.lit(OUTPUT))
    else:
        routed = conv.withColumn("value", F.when(bad, F.col("original")).otherwise(F.col("value"))).withColumn(
            "route", F.when(bad, F.lit(QUARANTINE)).otherwise(F.lit(OUTPUT))
        )
    return routed.withColumn("stage", F.lit(conversion.stage)).drop("bad", "original")


def outputs(routed: DataFrame, columns: list[str]) -> DataFrame:
    """The output route of a routed frame, as ``columns``."""
    return routed.filter(F.col("route") == OUTPUT).select(*columns)


def quarantined(routed: DataFrame, columns: list[str]) -> DataFrame:
    """The quarantine route of a routed frame, as ``columns``."""
    return routed.filter(F.col("route") == QUARANTINE).select(*columns)


def replay_quarantine(quarantine: DataFrame, conversion: Conversion, repair=None) -> DataFrame:
    """Re-run quarantined records of ``conversion``'s stage, after an optional repair.

    ``quarantine`` holds the original values with ``stage`` and ``reason``;
    ``repair`` is a ``Column -> Column`` function applied to each value
    first.  Returns the routed frame: records that now convert go to the
    output route, the rest stay quarantined with their original value.
    """
    held = quarantine.filter(F.col("stage") == conversion.stage).drop("stage", "reason", "route")
    original = held.withColumn("_held", F.col("value"))
    if repair is not None:
        original = original.withColumn("value", repair(F.col("value")))
    routed = route(original, conversion, "quarantine")
    return routed.withColumn(
        "value", F.when(F.col("route") == QUARANTINE, F.col("_held")).otherwise(F.col("value"))
    ).drop("_held")
