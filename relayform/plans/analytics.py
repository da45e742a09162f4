"""Topic maintenance and profiling jobs over stored topic tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relayform.functions.xml import xml_elements, xml_shape
from relayform.functions import headers as H
from relayform.functions import json as J
from relayform.operators import convert as C
from relayform.operators import topics as T
from relayform.operators.lateness import late_by_delay, record_lateness
from relayform.session import run_folder
from relayform.sources.topics import RECORD_ID, read_messages, table_path

# The three conversion stages and the topic table each reads.
STAGES = [
    ("xml_messages", C.xml_to_json),
    ("json_messages", C.json_to_xml),
    ("mq_envelopes", C.envelope_to_json),
]


# One row per stored record (DuckDB SQL over xml_messages; copies are equal in every column).
DEDUPE_REDELIVERIES_SQL = """
SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp", headers, timestamp_type FROM xml_messages
"""

# Latest record per (topic, partition, key), tombstones deleting keys (DuckDB SQL over json_messages).
LATEST_VALUE_PER_KEY_SQL = """
SELECT topic, "partition", key, "offset", "timestamp", value FROM (
  SELECT *, row_number() OVER (PARTITION BY topic, "partition", key ORDER BY "offset" DESC) AS rn
  FROM json_messages WHERE key IS NOT NULL
) WHERE rn = 1 AND value IS NOT NULL
"""

# Ten busiest non-null keys per topic and their share (DuckDB SQL over xml_messages).
HOT_KEYS_TOP10_SQL = """
WITH c AS (SELECT topic, key, count(*) AS messages FROM xml_messages GROUP BY topic, key),
t AS (SELECT topic, sum(messages) AS topic_rows FROM c GROUP BY topic),
r AS (
  SELECT topic, key, messages,
         row_number() OVER (PARTITION BY topic ORDER BY messages DESC, key ASC) AS rank
  FROM c WHERE key IS NOT NULL
)
SELECT r.topic, CAST(r.rank AS INTEGER) AS rank, r.key, r.messages, r.messages / t.topic_rows AS share
FROM r JOIN t USING (topic) WHERE r.rank <= 10
"""


def _read(spark: SparkSession, tables: str, name: str, spread: bool = False) -> DataFrame:
    return read_messages(spark, table_path(tables, name), spread=spread)


def dedupe_redeliveries(spark: SparkSession, tables: str) -> DataFrame:
    """The XML topic with each stored record (topic, partition, offset) exactly once."""
    df = T.dedupe_redeliveries(_read(spark, tables, "xml_messages"))
    return df.select("key", "value", "topic", "partition", "offset", "timestamp", "headers", "timestamp_type")


def latest_value_per_key(spark: SparkSession, tables: str) -> DataFrame:
    """Compacted view of the JSON topic: latest value per key, tombstones deleting keys."""
    return T.latest_value_per_key(_read(spark, tables, "json_messages"))


def replay_from_timestamp(spark: SparkSession, tables: str, start: str = "2026-11-05 00:00:00") -> DataFrame:
    """Re-run the XML conversion from ``start`` (UTC), per partition from its first record at or after it."""
    replayed = T.replay_from(_read(spark, tables, "xml_messages", spread=True), start)
    return C.convert(replayed, C.xml_to_json()).select(
        "key", "topic", "partition", "offset", "timestamp", "value", "bad"
    )


def hot_keys_top10(spark: SparkSession, tables: str) -> DataFrame:
    """The ten busiest keys per XML topic and their share of the topic."""
    return T.hot_keys(_read(spark, tables, "xml_messages"), k=10)


def approx_distinct_keys_per_hour(spark: SparkSession, tables: str) -> DataFrame:
    """Rows and estimated distinct keys per XML topic and UTC hour (HyperLogLog, 1% standard error)."""
    return T.distinct_keys_per_hour(_read(spark, tables, "xml_messages"))


def payload_size_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Value size percentiles per topic over the XML, JSON and envelope topics."""
    frames = [_read(spark, tables, t).select("topic", "value") for t, _ in STAGES]
    return T.size_quantiles(frames[0].unionByName(frames[1]).unionByName(frames[2]))


def stage_counts_by_hour(spark: SparkSession, tables: str) -> DataFrame:
    """Hourly rows, rejects, nulls and input bytes per conversion stage."""
    out = None
    for table, make in STAGES:
        conversion = make()
        converted = C.convert(_read(spark, tables, table, spread=True), conversion, keep_original=True)
        counts = T.stage_counts_by_hour(converted, conversion.stage)
        out = counts if out is None else out.unionByName(counts)
    return out


def bad_records_by_reason(spark: SparkSession, tables: str) -> DataFrame:
    """Rejected queue envelopes per UTC hour by the first rule they break."""
    converted = C.convert(_read(spark, tables, "mq_envelopes", spread=True), C.envelope_to_json())
    return (
        converted.filter(F.col("bad"))
        .groupBy(T.hour_of(F.col("timestamp")).alias("hour"), "reason")
        .agg(F.count(F.lit(1)).alias("bad_records"))
    )


def message_shape_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Per key path of the XML topic's JSON form: documents holding it, as array, as object."""
    facts = _read(spark, tables, "xml_messages", spread=True).select(xml_shape(F.col("value")).alias("facts"))
    return T.shape_profile(facts.filter(F.col("facts").isNotNull()))


def _tree(col) -> F.Column:
    """Comparable element tree: name, parent, attributes, trimmed text, child count."""
    els = xml_elements(col)["elements"]
    return F.transform(
        els,
        lambda e: F.struct(
            e["parent"], e["name"], e["attrs"],
            F.regexp_replace(e["text"], r"\A[ \t\r\n]+|[ \t\r\n]+\z", ""), e["children"],
        ),
    )


def round_trip(df: DataFrame, there: C.Conversion, back: C.Conversion) -> DataFrame:
    """Convert each value with ``there`` and the result with ``back``.

    Adds ``there`` (the intermediate value), replaces ``value`` by the value
    after both steps and keeps ``original``; ``bad`` and ``reason`` come from
    the first step that failed.
    """
    first = C.convert(df, there, keep_original=True).select(
        *[c for c in df.columns if c != "value"], "original",
        F.col("value").alias("there"), F.col("value"), F.col("reason").alias("_first_reason"),
    )
    second = C.convert(first, back)
    return second.withColumn("reason", F.coalesce(F.col("_first_reason"), F.col("reason"))).withColumn(
        "bad", F.col("reason").isNotNull()
    ).drop("_first_reason")


def xml_json_xml_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """XML to JSON and back to XML; ``unchanged`` when the element trees are equal.

    Trees compare names, nesting, attributes and trimmed text, ignoring the
    declaration, comments and white space between tags.  Attributes come
    back as child elements, so documents with attributes change.
    """
    both = round_trip(_read(spark, tables, "xml_messages", spread=True), C.xml_to_json(), C.json_to_xml(any_depth=True))
    same = _tree(F.col("original")) == _tree(F.col("value"))
    return both.select(
        "key", "topic", "partition", "offset", F.col("there").alias("json"), "value",
        F.when(F.col("original").isNotNull() & ~F.col("bad"), F.coalesce(same, F.lit(False))).alias("unchanged"),
        "bad", "reason",
    )


def json_xml_json_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """JSON to XML and back to JSON; ``unchanged`` when the two JSON documents are equal.

    Documents compare structurally (keys in any order).  Numbers, booleans
    and nulls come back as strings, so documents holding them change.
    """
    both = round_trip(_read(spark, tables, "json_messages", spread=True), C.json_to_xml(any_depth=True), C.xml_to_json())
    same = F.to_json(F.try_parse_json(F.col("original"))) == F.to_json(F.try_parse_json(F.col("value")))
    return both.select(
        "key", "topic", "partition", "offset", F.col("there").alias("xml"), "value",
        F.when(F.col("original").isNotNull() & ~F.col("bad"), F.coalesce(same, F.lit(False))).alias("unchanged"),
        "bad", "reason",
    )


def keys_in_several_partitions(spark: SparkSession, tables: str) -> DataFrame:
    """Keys of the XML topics stored in more than one partition, where per-key order can break."""
    return T.keys_in_several_partitions(_read(spark, tables, "xml_messages"))


def quarantine_reasons_by_stage(spark: SparkSession, tables: str) -> DataFrame:
    """Rejects per conversion stage, topic and reason, with their share of the topic's rows."""
    out = None
    for table, make in STAGES:
        conversion = make()
        converted = C.convert(_read(spark, tables, table, spread=True), conversion)
        part = T.quarantine_reasons(converted, conversion.stage)
        out = part if out is None else out.unionByName(part)
    return out


# Keys stored in more than one partition of a topic (DuckDB SQL over xml_messages).
KEYS_IN_SEVERAL_PARTITIONS_SQL = """
SELECT topic, key, count(DISTINCT "partition") AS partitions, count(*) AS messages,
       min("partition") AS first_partition, max("partition") AS last_partition
FROM xml_messages WHERE key IS NOT NULL
GROUP BY topic, key HAVING count(DISTINCT "partition") > 1
"""


TRACE_TABLES = ["xml_messages", "json_messages", "mq_envelopes", "payment_messages"]


def trace_activity(spark: SparkSession, tables: str) -> DataFrame:
    """Where each trace id travels: records per topic carrying it, from b3 headers and envelope trace ids."""
    sightings = None
    for table in TRACE_TABLES:
        df = _read(spark, tables, table)
        part = df.select(H.b3_trace_id("headers").alias("trace_id"), "topic", F.lit("b3_header").alias("source"), "timestamp")
        if table == "mq_envelopes":
            envelope = C.with_object(df).select(
                J.string_member(F.col("_obj"), C.TRACE_FIELD).alias("trace_id"), "topic",
                F.lit("envelope").alias("source"), "timestamp",
            )
            part = part.unionByName(envelope)
        sightings = part if sightings is None else sightings.unionByName(part)
    return T.trace_activity(sightings)


# Records per trace id, topic and source, with first and last record time (DuckDB SQL).
TRACE_ACTIVITY_SQL = """
WITH headers AS (
  SELECT split_part(decode(list_filter(headers, lambda h: h.key = 'b3')[-1].value), '-', 1) AS trace_id,
         topic, 'b3_header' AS source, "timestamp"
  FROM (SELECT headers, topic, "timestamp" FROM xml_messages
        UNION ALL SELECT headers, topic, "timestamp" FROM json_messages
        UNION ALL SELECT headers, topic, "timestamp" FROM mq_envelopes
        UNION ALL SELECT headers, topic, "timestamp" FROM payment_messages)
), envelopes AS (
  SELECT CASE WHEN ok AND json_type(j, '$.TRACEY_ID') = 'VARCHAR' THEN json_extract_string(j, '$.TRACEY_ID') END AS trace_id,
         topic, 'envelope' AS source, "timestamp"
  FROM (
    SELECT *, coalesce(json_type(j) = 'OBJECT' AND len(json_keys(j)) = len(list_distinct(json_keys(j))), false) AS ok
    FROM (SELECT *, CASE WHEN json_valid(value) THEN value END AS j FROM mq_envelopes)
  )
)
SELECT trace_id, topic, source, count(*) AS records, min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM (SELECT * FROM headers UNION ALL SELECT * FROM envelopes)
WHERE trace_id IS NOT NULL
GROUP BY trace_id, topic, source
"""


#: Candidate watermark delays, in minutes.
DELAYS = [1, 10, 60, 360, 1440, 2880]


def late_records_by_delay(spark: SparkSession, tables: str, minutes: list[int] | None = None) -> DataFrame:
    """How many records of each topic arrive later than each candidate watermark delay."""
    named = ["xml_messages", "json_messages", "mq_envelopes", "payment_messages", "raw_records"]
    frames = [read_messages(spark, table_path(tables, t), raw=t == "raw_records").select(*RECORD_ID, "timestamp") for t in named]
    lateness = record_lateness(reduce(DataFrame.unionByName, frames), run_folder(spark, "late-records"))
    return late_by_delay(lateness, minutes or DELAYS)
