"""Writing message frames to folders and topics.

Folder sinks are Parquet.  A batch append is keyed by a batch id: each id
is one partition folder (split by route where rows have one), written with dynamic partition overwrite, so
replaying an already committed batch replaces it with the same rows
(adds nothing) while a new id appends.  Streaming sinks use Spark's file
sink, whose metadata log commits each micro-batch exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relayform.sources.topics import MESSAGE_SCHEMA

BATCH_COLUMN = "batch_id"
ROUTE_COLUMN = "route"


def append_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Append ``df`` to folder ``path`` as batch ``batch_id``, idempotently per id."""
    (
        df.withColumn(BATCH_COLUMN, F.lit(int(batch_id)).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COLUMN, *(c for c in df.columns if c == ROUTE_COLUMN))
        .parquet(path)
    )


def next_batch_id(spark: SparkSession, path: str) -> int:
    """The first batch id above all that folder ``path`` holds; 0 for a new folder."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in fs.listStatus(folder)] if fs.exists(folder) else []
    return max((int(n.split("=")[1]) for n in names if n.startswith(f"{BATCH_COLUMN}=")), default=-1) + 1


def read_stored(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """What folder ``path`` holds, read with a declared schema.

    A job that had nothing to write leaves no file to infer a schema from, or no folder
    at all; both read as an empty table.  Declared columns that no file has are null.
    """
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def read_batches(spark: SparkSession, path: str, schema: T.StructType = MESSAGE_SCHEMA) -> DataFrame:
    """Every committed batch of folder ``path``, without the batch id.

    ``schema`` is that of the rows given to :func:`append_batch`, by default a message frame's.
    """
    return read_stored(spark, path, with_columns(schema, batch_id="long")).drop(BATCH_COLUMN)


def with_columns(schema: T.StructType, **types: str | T.DataType) -> T.StructType:
    """``schema`` with more columns, each given as name and type."""
    longer = T.StructType(list(schema.fields))
    for name, kind in types.items():
        longer.add(name, kind)
    return longer


def write_kafka(df: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Append a message frame to a live topic (needs the Spark Kafka connector).

    The destination is ``topic``; the frame's own ``topic`` column, the source
    topic, is not sent.  Keys, values and headers go as they are.
    """
    (
        df.select("key", "value", "headers")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )
