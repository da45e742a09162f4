"""Ordered work on groups of any size.

A running total or a comparison with the row before needs a group's rows in order,
which for a hot group means one task sorting a large share of the table.  Here the
whole table is cut into slices of like size along the order, across groups, so a hot
group spans many slices.  Slices are worked on side by side; what has to pass from one
to the next is a row or two for each group in a slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE = "slice"


def in_slices(df: DataFrame, order: list[str], folder: str) -> DataFrame:
    """``df`` with a column ``slice``; each slice holds one range of ``order``.

    Ranges are found by sampling, so the slices are written to ``folder`` and read
    back: a recomputed task then meets the same ones.
    """
    dealt = df.repartitionByRange(*order).withColumn(SLICE, F.spark_partition_id())
    dealt.write.parquet(folder)
    return df.sparkSession.read.schema(dealt.schema).parquet(folder)
