"""Conversion jobs over a folder of stored topic tables.

Each job takes a session and the folder holding the topic tables
(``<name>.parquet``) and returns a DataFrame; nothing runs until the
caller acts on it.  Conversions are narrow: one row out per row in, and
filters and column pruning reach the Parquet scan.  The only shuffle is
the round-robin spread of an input with fewer partitions than cores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relayform.functions import headers as H
from relayform.functions import json as J
from relayform.operators import convert as C
from relayform.sources.topics import decode_messages, read_messages, table_path

CONVERTED_COLUMNS = ["key", "topic", "partition", "offset", "value", "bad"]

# Envelopes with j, the value when it is valid JSON, and ok, whether it is an object
# without duplicate top-level keys (DuckDB SQL over mq_envelopes).
_DUCKDB_ENVELOPES = """(
  SELECT *, coalesce(json_type(j) = 'OBJECT' AND len(json_keys(j)) = len(list_distinct(json_keys(j))), false) AS ok
  FROM (SELECT *, CASE WHEN json_valid(value) THEN value END AS j FROM mq_envelopes)
)"""

# The top-level string field XML of each envelope, strictly (DuckDB SQL over mq_envelopes).
EXTRACT_FIELD_SQL = f"""
SELECT key, topic, "partition", "offset",
  CASE WHEN ok AND json_type(j, '$.XML') = 'VARCHAR' THEN json_extract_string(j, '$.XML') END AS value,
  value IS NOT NULL AND NOT (ok AND coalesce(json_type(j, '$.XML') = 'VARCHAR', false)) AS bad
FROM {_DUCKDB_ENVELOPES}
"""

# Order id and trace id of each envelope, strings only (DuckDB SQL over mq_envelopes).
EXTRACT_TRACE_IDS_SQL = f"""
SELECT key, topic, "partition", "offset",
  CASE WHEN ok AND json_type(j, '$.ORDER_ID') = 'VARCHAR' THEN json_extract_string(j, '$.ORDER_ID') END AS order_id,
  CASE WHEN ok AND json_type(j, '$.TRACEY_ID') = 'VARCHAR' THEN json_extract_string(j, '$.TRACEY_ID') END AS trace_id
FROM {_DUCKDB_ENVELOPES}
"""

# Trace and span id of the last b3 header of each XML message (DuckDB SQL over xml_messages).
EXTRACT_TRACE_HEADERS_SQL = """
SELECT key, topic, "partition", "offset",
  split_part(b3, '-', 1) AS trace_id,
  CASE WHEN len(string_split(b3, '-')) > 1 THEN string_split(b3, '-')[2] END AS span_id
FROM (
  SELECT *, decode(list_filter(headers, lambda h: h.key = 'b3')[-1].value) AS b3 FROM xml_messages
)
"""

# The stored XML topic, every stored copy (DuckDB SQL).
READ_MESSAGES_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp", headers, timestamp_type FROM xml_messages
"""


def _converted(spark: SparkSession, tables: str, table: str, conversion: C.Conversion) -> DataFrame:
    df = read_messages(spark, table_path(tables, table), spread=True)
    return C.convert(df, conversion).select(*CONVERTED_COLUMNS)


def xml_to_json(spark: SparkSession, tables: str) -> DataFrame:
    """Every XML order message as JSON (root name as top key, leaves strings), ``bad`` marking malformed XML."""
    return _converted(spark, tables, "xml_messages", C.xml_to_json())


def json_to_xml(spark: SparkSession, tables: str) -> DataFrame:
    """Every JSON order message as XML without declaration or added root."""
    return _converted(spark, tables, "json_messages", C.json_to_xml(any_depth=True))


def json_to_xml_wrapped(spark: SparkSession, tables: str, outer_node: str = "orderMessage") -> DataFrame:
    """Every JSON order message as XML inside one configured outer element.

    An invalid outer node fails here, before any record is read.
    """
    return _converted(spark, tables, "json_messages", C.json_to_xml(outer_node, any_depth=True))


def extract_field(spark: SparkSession, tables: str, field: str = "XML") -> DataFrame:
    """One top-level string field of each queue envelope, read strictly."""
    return _converted(spark, tables, "mq_envelopes", C.extract_field(field, any_depth=True))


def append_trace_id(spark: SparkSession, tables: str) -> DataFrame:
    """JSON order messages with top-level ``traceId`` taken from their ``b3`` header."""
    return _converted(spark, tables, "json_messages", C.append_trace_id(any_depth=True))


def envelope_to_json(spark: SparkSession, tables: str) -> DataFrame:
    """Queue envelopes unwrapped: embedded XML as JSON with the trace id beside the root."""
    return _converted(spark, tables, "mq_envelopes", C.envelope_to_json())


def xml_to_json_declared_schema(spark: SparkSession, tables: str) -> DataFrame:
    """XML orders to JSON through the declared order fields (orderId, randomValue)."""
    return _converted(
        spark, tables, "xml_messages", C.xml_to_json_declared(C.ORDER_FIELDS, "order")
    )


def extract_trace_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Each envelope's ORDER_ID and TRACEY_ID (strings only) beside its message key."""
    df = C.with_object(read_messages(spark, table_path(tables, "mq_envelopes")))
    obj = F.col("_obj")
    return df.select(
        "key",
        "topic",
        "partition",
        "offset",
        J.string_member(obj, "ORDER_ID").alias("order_id"),
        J.string_member(obj, C.TRACE_FIELD).alias("trace_id"),
    )


def extract_trace_headers(spark: SparkSession, tables: str) -> DataFrame:
    """The propagated b3 trace and span ids of each XML message."""
    df = read_messages(spark, table_path(tables, "xml_messages")).withColumn("_b3", H.b3_text("headers"))
    b3 = H.b3_parts_of(F.col("_b3"))
    return df.select("key", "topic", "partition", "offset", b3["trace_id"].alias("trace_id"), b3["span_id"].alias("span_id"))


def decode_raw_messages(spark: SparkSession, tables: str) -> DataFrame:
    """The raw byte topic as text messages; invalid UTF-8 becomes U+FFFD."""
    df = decode_messages(read_messages(spark, table_path(tables, "raw_records"), raw=True))
    return df.select("key", "topic", "partition", "offset", "value")


def read_xml_topic(spark: SparkSession, tables: str) -> DataFrame:
    """The stored XML topic as a message frame, every stored copy, schema checked."""
    df = read_messages(spark, table_path(tables, "xml_messages"))
    return df.select("key", "value", "topic", "partition", "offset", "timestamp", "headers", "timestamp_type")


def map_values_sizes(spark: SparkSession, tables: str) -> DataFrame:
    """Apply a caller-supplied value function to three topics, here the byte length of each value.

    Shows the extension point: any ``Column -> Column`` function replaces
    the value, one row out per row in, key and metadata kept.
    """
    frames = []
    for table in ("xml_messages", "json_messages", "mq_envelopes"):
        df = read_messages(spark, table_path(tables, table))
        frames.append(C.map_values(df, lambda v: F.octet_length(v).cast("string")))
    out = frames[0].unionByName(frames[1]).unionByName(frames[2])
    return out.select("key", "topic", "partition", "offset", "value")
