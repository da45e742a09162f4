"""Stored topics as message frames: schemas, reads and decoding.

A *message frame* has the columns a topic reader gives: key, value, topic,
partition, offset, timestamp, timestamp_type and headers.  Text topics hold
key and value as strings; raw topics as bytes.  Reads check the stored
schema against the declared frame before any row is returned, so a job
never runs on a table that only looks like a topic.
"""

from __future__ import annotations

import os

from pyspark.errors import PySparkAttributeError, PySparkNotImplementedError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relayform.functions.headers import utf8_text

HEADERS = T.ArrayType(
    T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())])
)


def _frame(payload: T.DataType) -> T.StructType:
    return T.StructType(
        [
            T.StructField("key", payload),
            T.StructField("value", payload),
            T.StructField("topic", T.StringType()),
            T.StructField("partition", T.IntegerType()),
            T.StructField("offset", T.LongType()),
            T.StructField("timestamp", T.TimestampType()),
            T.StructField("timestamp_type", T.IntegerType()),
            T.StructField("headers", HEADERS),
        ]
    )


MESSAGE_SCHEMA = _frame(T.StringType())
RAW_SCHEMA = _frame(T.BinaryType())

# Columns that identify one stored record.
RECORD_ID = ["topic", "partition", "offset"]


class SchemaMismatch(ValueError):
    """The stored table is not a message frame of the declared kind."""


def table_path(base: str, name: str) -> str:
    """Path of table ``name`` stored under folder ``base`` (``name.parquet``)."""
    return os.path.join(base, f"{name}.parquet")


def _shape(schema: T.StructType):
    return sorted((f.name, f.dataType.simpleString()) for f in schema.fields)


def check_frame(actual: T.StructType, declared: T.StructType) -> None:
    """Raise SchemaMismatch unless ``actual`` has exactly the declared columns and types.

    Column order does not matter (columns are read by name); nullability is
    not checked, since a topic reader may give any column as null.
    """
    if _shape(actual) != _shape(declared):
        raise SchemaMismatch(
            "source is not a message frame: expected "
            f"{declared.simpleString()}, found {actual.simpleString()}"
        )


def read_messages(spark: SparkSession, path: str, raw: bool = False, spread: bool = False) -> DataFrame:
    """Batch read of a stored topic, from its earliest record, schema checked first.

    ``spread`` is for jobs that spend their time per record (conversions):
    see :func:`spread_partitions`.
    """
    declared = RAW_SCHEMA if raw else MESSAGE_SCHEMA
    stored = spark.read.parquet(path)
    check_frame(stored.schema, declared)
    df = stored.select(*[f.name for f in declared.fields])
    return spread_partitions(df) if spread else df


def spread_partitions(df: DataFrame) -> DataFrame:
    """Give per-record work at least one partition per core.

    A topic stored as a few large files or row groups scans as only that
    many tasks, which would leave most cores idle during a conversion.  Such
    an input is spread round-robin over the cluster's default parallelism.
    A large table already has more scan partitions than cores, and then
    this returns ``df`` unchanged: no shuffle is added.
    """
    try:
        target = df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except (PySparkAttributeError, PySparkNotImplementedError):  # a session without the RDD API (Spark Connect): leave the plan as it is
        return df
    if partitions >= target:
        return df
    return df.repartition(target)


def read_message_stream(
    spark: SparkSession, path: str, raw: bool = False, max_bytes_per_trigger: int | None = None
) -> DataFrame:
    """Streaming read of a stored topic folder or file with the declared frame schema.

    The schema is checked against what is stored before the stream starts;
    files are then taken oldest first, each exactly once per checkpoint.
    ``max_bytes_per_trigger`` ends a micro-batch at the file that
    reaches it; every batch takes one file at least.
    """
    declared = RAW_SCHEMA if raw else MESSAGE_SCHEMA
    check_frame(spark.read.parquet(path).schema, declared)
    reader = spark.readStream.schema(declared).option("latestFirst", "false")
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    folder, only = _stream_folder(spark, path)
    if only is not None:
        reader = reader.option("pathGlobFilter", only)
    return reader.parquet(folder)


def _stream_folder(spark: SparkSession, path: str):
    """(folder, file name filter): a file source streams folders, so a single file
    is read as its folder filtered to that file's name."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.isFile(hpath):
        return hpath.getParent().toString(), hpath.getName()
    return path, None


def read_kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """Streaming read of a live topic as a raw message frame, from the earliest offset.

    Each topic partition is read by one task, so a key's records leave in
    the order they arrived.  ``min_partitions`` splits large offset ranges
    over more tasks for throughput, but then records of one key may be
    written out of order; use it only where that does not matter.  Needs
    the Spark Kafka connector on the classpath.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("includeHeaders", "true")
    )
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return (
        reader.load()
        .select("key", "value", "topic", "partition", "offset", "timestamp", "timestampType", "headers")
        .withColumnRenamed("timestampType", "timestamp_type")
    )


def decode_messages(df: DataFrame) -> DataFrame:
    """Raw byte records as text messages.

    Key and value are read as UTF-8; each invalid sequence becomes U+FFFD,
    valid text (a leading U+FEFF, NUL, white space) is kept exactly, empty
    bytes give "" and null stays null.  Never fails on bad bytes.
    """
    return df.withColumn("key", utf8_text(F.col("key"))).withColumn("value", utf8_text(F.col("value")))
