"""Order histories over the XML, JSON and queue topics."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relayform.operators import convert as C
from relayform.operators import history as H
from relayform.operators.policy import OUTPUT, route
from relayform.session import run_folder
from relayform.sources.sinks import append_batch, read_stored, with_columns
from relayform.sources.topics import MESSAGE_SCHEMA, RECORD_ID, read_messages, table_path

ORDER_TOPIC = "ops.orders.xml"
#: Order documents by topic: rejected records keep their value and reason.
DOCUMENTS = with_columns(MESSAGE_SCHEMA, digest="binary", stage="string", reason="string", route="string")


def order_documents(spark: SparkSession, tables: str, folder: str) -> DataFrame:
    """Every keyed order record of three topics with its JSON document, written to ``folder``.

    XML becomes JSON, JSON objects stay as they are, and envelopes give the document in
    their XML.  Records that hold none go to the quarantine route with their reason.
    """
    unwrapped = C.then(C.extract_field(C.XML_FIELD, any_depth=True), C.xml_to_json(), "envelope_document")
    for number, (table, conversion) in enumerate([("xml_messages", C.xml_to_json()), ("json_messages", C.json_document()), ("mq_envelopes", unwrapped)]):
        rows = read_messages(spark, table_path(tables, table), spread=True).filter(F.col("key").isNotNull())
        if table == "xml_messages":
            rows = rows.filter(F.col("topic") == ORDER_TOPIC)
        routed = route(rows, conversion, "quarantine")
        append_batch(routed.withColumn("digest", H.document_digest(F.when(F.col("route") == OUTPUT, F.col("value")))), folder, number)
    return read_stored(spark, folder, DOCUMENTS)


def order_history(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """The documents that each order had over time, from all topics together.

    Writes ``documents`` (with their quarantine) and ``history`` to ``folder``, or to a new one.
    Documents are joined to their versions at the end: the sorting moves digests only.
    """
    folder = folder or run_folder(spark, "order-history")
    documents = order_documents(spark, tables, os.path.join(folder, "documents")).filter(F.col("route") == OUTPUT)
    found = H.versions(documents, ["key"], os.path.join(folder, "slices"))
    texts = documents.select(*RECORD_ID, F.col("value").alias("document"))
    history = found.join(texts, RECORD_ID).dropDuplicates(RECORD_ID)
    history.select("key", *RECORD_ID, "valid_from", "valid_to", "records", "document").write.parquet(os.path.join(folder, "history"))
    return spark.read.parquet(os.path.join(folder, "history"))
