"""Jobs that load messages into typed tables.

Loads write one routed dataset per run: accepted rows (typed columns) and
rejected rows (original value and reason) leave the same job, partitioned
by route, so each record is parsed once.  Each run appends under its own
batch id; replaying a batch id rewrites that batch only.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relayform.functions import json as J
from relayform.operators import convert as C
from relayform.operators import records as R
from relayform.operators import sales
from relayform.operators.policy import OUTPUT, QUARANTINE
from relayform.session import run_folder
from relayform.sources.sinks import BATCH_COLUMN, append_batch, next_batch_id, read_stored, with_columns
from relayform.sources.topics import MESSAGE_SCHEMA, read_messages, spread_partitions, table_path

RECORD_COLUMNS = ["key", "topic", "partition", "offset", "id", "amount", "bad"]

# Typed (id, amount) rows of the JSON payment topic (DuckDB SQL over payment_messages).
JSON_TO_RECORDS_SQL = r"""
WITH m AS (
  SELECT *, CASE WHEN json_valid(value) THEN value END AS j
  FROM payment_messages WHERE topic = 'pay.json.in'
), o AS (
  SELECT *, coalesce(json_type(j) = 'OBJECT' AND ltrim(value, ' ' || chr(9) || chr(10) || chr(13)) LIKE '{%'
                     AND len(json_keys(j)) = len(list_distinct(json_keys(j))), false) AS ok
  FROM m
), p AS (
  SELECT *, CASE WHEN ok AND json_type(j, '$.Payment') = 'OBJECT' THEN json_extract(j, '$.Payment') END AS pay
  FROM o
), f AS (
  SELECT *,
    json_type(pay, '$.id') AS id_t,
    json_type(pay, '$.amount') AS amt_t,
    regexp_replace(json_extract_string(pay, '$.amount'), '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS amt_s
  FROM p
), a AS (
  SELECT *,
    CASE WHEN amt_t IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') THEN CAST(json_extract(pay, '$.amount') AS DOUBLE)
         WHEN amt_t = 'VARCHAR' AND regexp_full_match(amt_s, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
         THEN CAST(amt_s AS DOUBLE) END AS amt
  FROM f
), g AS (
  SELECT *, pay IS NOT NULL AND len(json_keys(pay)) = len(list_distinct(json_keys(pay)))
            AND id_t = 'VARCHAR' AND amt IS NOT NULL AS good
  FROM a
)
SELECT key, topic, "partition", "offset",
  CASE WHEN good THEN json_extract_string(pay, '$.id') END AS id,
  CASE WHEN good THEN amt END AS amount,
  value IS NOT NULL AND NOT coalesce(good, false) AS bad
FROM g
"""
#: What a folder of loaded records holds; payments and orders each fill their own columns.
LOADED_SCHEMA = with_columns(
    MESSAGE_SCHEMA, id="string", amount="double", order_id="string", lines=R.ORDER_LINES, reason="string", route="string", batch_id="long"
)
TABLE_COLUMNS = ["key", "topic", "partition", "offset", "timestamp", "id", "amount"]
#: Route of null values.
SKIPPED = "skipped"
XML_PAYMENTS = "pay.xml.in"
JSON_PAYMENTS = "pay.json.in"


def _payments(spark: SparkSession, tables: str, topic: str) -> DataFrame:
    df = read_messages(spark, table_path(tables, "payment_messages")).filter(F.col("topic") == topic)
    return spread_partitions(df)


def xml_to_records(spark: SparkSession, tables: str) -> DataFrame:
    """XML payments (topic pay.xml.in) as typed (id, amount) rows, ``bad`` marking non-conforming ones."""
    return R.xml_payment_records(_payments(spark, tables, XML_PAYMENTS)).select(*RECORD_COLUMNS)


def json_to_records(spark: SparkSession, tables: str) -> DataFrame:
    """JSON payments (topic pay.json.in) as typed (id, amount) rows, ``bad`` marking non-conforming ones."""
    return R.json_payment_records(_payments(spark, tables, JSON_PAYMENTS)).select(*RECORD_COLUMNS)


def xml_orders_to_records(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Load XML orders with their order lines into a typed table, quarantining rejects.

    Returns this load's rows, rejected ones and null values included.  :func:`loaded_table`
    and :func:`loaded_quarantine` read what ``folder`` holds of all loads.
    """
    folder = folder or os.path.join(run_folder(spark, "orders-xml"), "orders")
    df = read_messages(spark, table_path(tables, "xml_messages"), spread=True)
    batch_id = load_records(R.xml_order_records(df), folder)
    loaded = read_stored(spark, folder, LOADED_SCHEMA).filter(F.col(BATCH_COLUMN) == batch_id)
    return loaded.withColumn("bad", F.col("route") == QUARANTINE).select(
        "key", "topic", "partition", "offset", "order_id", "lines", "bad"
    )


def load_records(records: DataFrame, folder: str, batch_id: int | None = None) -> int:
    """Append one batch of records to ``folder``, by default under a new batch id; return the id.

    ``records`` carries typed columns, ``bad``, ``reason`` and the original ``value``,
    which only the quarantine keeps.  Null values are neither loaded nor quarantined;
    they stay on a route of their own, so that every row is accounted for.
    """
    if batch_id is None:
        batch_id = next_batch_id(records.sparkSession, folder)
    way = F.when(F.col("value").isNull(), SKIPPED).when(F.col("bad"), QUARANTINE).otherwise(OUTPUT)
    routed = records.withColumn("route", way).withColumn("value", F.when(F.col("bad"), F.col("value")))
    append_batch(routed.drop("bad"), folder, batch_id)
    return batch_id


def loaded_table(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    """The accepted rows of a loaded folder."""
    return read_stored(spark, folder, LOADED_SCHEMA).filter(F.col("route") == OUTPUT).select(*columns)


def loaded_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """The rejected rows of a loaded folder with original value and reason."""
    return read_stored(spark, folder, LOADED_SCHEMA).filter(F.col("route") == QUARANTINE).select(
        "key", "value", "topic", "partition", "offset", "timestamp", "reason"
    )


def payments_xml_to_table(
    spark: SparkSession, tables: str, folder: str | None = None, batch_id: int | None = None
) -> DataFrame:
    """Append XML payments to the typed payments table in ``folder``, quarantining rejects; returns the table.

    Each load is a batch of its own; a load that names an earlier ``batch_id`` replaces that batch.
    """
    folder = folder or os.path.join(run_folder(spark, "payments-xml"), "payments")
    load_records(R.xml_payment_records(_payments(spark, tables, XML_PAYMENTS)), folder, batch_id)
    return loaded_table(spark, folder, TABLE_COLUMNS)


def payments_json_to_table(
    spark: SparkSession, tables: str, folder: str | None = None, batch_id: int | None = None
) -> DataFrame:
    """Append JSON payments to the typed payments table in ``folder``, quarantining rejects; returns the table.

    Each load is a batch of its own; a load that names an earlier ``batch_id`` replaces that batch.
    """
    folder = folder or os.path.join(run_folder(spark, "payments-json"), "payments")
    load_records(R.json_payment_records(_payments(spark, tables, JSON_PAYMENTS)), folder, batch_id)
    return loaded_table(spark, folder, TABLE_COLUMNS)


def accepted_payments(spark: SparkSession, tables: str) -> DataFrame:
    """Accepted payments of both topics: not bad, value not null."""
    xml = R.xml_payment_records(_payments(spark, tables, XML_PAYMENTS))
    js = R.json_payment_records(_payments(spark, tables, JSON_PAYMENTS))
    cols = ["id", "amount", "timestamp", "topic", "partition", "offset"]
    both = xml.select(*cols, "bad", "value").unionByName(js.select(*cols, "bad", "value"))
    return both.filter(~F.col("bad") & F.col("value").isNotNull()).select(*cols)


def payments_by_id(accepted: DataFrame) -> DataFrame:
    """One row per payment id: the latest accepted record and how many there were.

    Latest orders by timestamp, then topic, partition and offset.  Both
    aggregates are partial, so a payment id that recurs in many rows is
    folded per task before the shuffle.
    """
    order = F.struct("timestamp", "topic", "partition", "offset")
    return accepted.groupBy("id").agg(
        F.max_by(F.struct("amount", "timestamp", "topic", "partition", "offset"), order).alias("r"),
        F.count(F.lit(1)).alias("records"),
    ).select(
        "id",
        F.col("r.amount").alias("amount"),
        F.col("r.timestamp").alias("timestamp"),
        F.col("r.topic").alias("topic"),
        F.col("r.partition").alias("partition"),
        F.col("r.offset").alias("offset"),
        "records",
    )


def _versions(spark: SparkSession, folder: str) -> tuple[list[int], int]:
    """(committed snapshot versions under ``folder``, the next unused version number).

    A version is committed once its table write has finished (``_SUCCESS``);
    a folder left by an interrupted merge is skipped, never reused.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return [], 0
    committed, seen = [], [-1]
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if not name.startswith("version="):
            continue
        number = int(name.split("=", 1)[1])
        seen.append(number)
        if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "table/_SUCCESS")):
            committed.append(number)
    return sorted(committed), max(seen) + 1


def _merge_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per id, the later of two latest records and the sum of their counts."""
    def latest(side):
        return F.struct(
            F.col(f"{side}.timestamp").alias("timestamp"), F.col(f"{side}.topic").alias("topic"),
            F.col(f"{side}.partition").alias("partition"), F.col(f"{side}.offset").alias("offset"),
            F.col(f"{side}.amount").alias("amount"),
        )

    joined = old.alias("o").join(new.alias("n"), F.col("o.id") == F.col("n.id"), "full_outer")
    best = F.greatest(
        F.when(F.col("o.id").isNotNull(), latest("o")), F.when(F.col("n.id").isNotNull(), latest("n"))
    )
    return joined.select(
        F.coalesce(F.col("o.id"), F.col("n.id")).alias("id"),
        best["amount"].alias("amount"),
        best["timestamp"].alias("timestamp"),
        best["topic"].alias("topic"),
        best["partition"].alias("partition"),
        best["offset"].alias("offset"),
        (F.coalesce(F.col("o.records"), F.lit(0)) + F.coalesce(F.col("n.records"), F.lit(0))).alias("records"),
    )


def merge_payments(spark: SparkSession, accepted: DataFrame, folder: str, batch_id: int) -> DataFrame:
    """Merge one batch of accepted payments into the payments table under ``folder``.

    The table is kept as numbered snapshots, one row per payment id.  A
    merge pre-aggregates the batch by id (partial aggregation folds a
    recurring id per task), joins it with the latest snapshot on id (one
    row per id on each side, so no skew) and writes the next snapshot; a
    snapshot counts once its table write has committed.  Each snapshot
    records which batch ids it holds, so merging a batch again returns the
    current table unchanged.
    """
    versions, nxt = _versions(spark, folder)
    if versions:
        current = os.path.join(folder, f"version={versions[-1]}")
        merged = spark.read.parquet(os.path.join(current, "batches"))
        if merged.filter(F.col("batch_id") == batch_id).limit(1).count():
            return spark.read.parquet(os.path.join(current, "table"))
        table = _merge_rows(spark.read.parquet(os.path.join(current, "table")), payments_by_id(accepted))
        batches = merged.unionByName(spark.range(1).select(F.lit(batch_id).cast("bigint").alias("batch_id")))
    else:
        table = payments_by_id(accepted)
        batches = spark.range(1).select(F.lit(batch_id).cast("bigint").alias("batch_id"))
    target = os.path.join(folder, f"version={nxt}")
    batches.coalesce(1).write.parquet(os.path.join(target, "batches"))
    table.write.parquet(os.path.join(target, "table"))
    return spark.read.parquet(os.path.join(target, "table"))


def upsert_payments(spark: SparkSession, tables: str) -> DataFrame:
    """Payments of both topics merged by id, later records replacing earlier ones.

    The merge runs twice with the same batch to show it is idempotent.
    """
    folder = run_folder(spark, "payments-upsert")
    accepted = accepted_payments(spark, tables)
    merge_payments(spark, accepted, folder, batch_id=0)
    return merge_payments(spark, accepted, folder, batch_id=0)


def sales_by_sku_and_day(spark: SparkSession, tables: str) -> DataFrame:
    """Quantity and revenue per day, SKU and currency of the XML order and return topics."""
    records = R.xml_order_records(read_messages(spark, table_path(tables, "xml_messages"), spread=True))
    return sales.sales_by_sku_and_day(records.filter(F.col("order_id").isNotNull()))


def reconcile_payment_topics(spark: SparkSession, tables: str) -> DataFrame:
    """Payments received as XML against those received as JSON, id by id."""
    accepted = accepted_payments(spark, tables)
    return sales.reconcile(accepted.filter(F.col("topic") == XML_PAYMENTS), accepted.filter(F.col("topic") == JSON_PAYMENTS))


def envelope_id_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Queue envelopes whose message key, order id and embedded order id disagree.

    Unwrapping drops the envelope's order id, and consumers find orders by key.
    """
    rows = C.with_object(read_messages(spark, table_path(tables, "mq_envelopes"), spread=True))
    rows = rows.withColumn("envelope_order_id", J.string_member(F.col("_obj"), "ORDER_ID")).withColumn("value", J.string_member(F.col("_obj"), C.XML_FIELD))
    found = R.xml_order_records(rows.drop("_obj")).withColumnRenamed("order_id", "document_order_id")
    ids = ["key", "envelope_order_id", "document_order_id"]
    return found.filter(sales.any_differ(*map(F.col, ids))).select("key", "topic", "partition", "offset", "timestamp", *ids[1:])
