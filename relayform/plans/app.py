"""One configured converter job, set up from environment variables.

    spark-submit --py-files relayform.zip relayform/plans/app.py

Settings, with their defaults:

================  ==================  =========================================
MODE              xmlToJson           mode name, resolved as by ``resolve_mode``
XML_OUTER_NODE    (empty)             outer element for JSON to XML
INPUT_KAFKA_TOPIC incoming.op.msgs    topic to read, or a folder of stored messages
OUTPUT_KAFKA_TOPIC modify.op.msgs     topic to write, or a sink folder
KAFKA_BROKERS     (none)              bootstrap servers; without them the topics are folders
APP_NAME          relayform-converter query name and checkpoint folder name
BAD_RECORDS       fail                fail, skip or quarantine
TRIGGER           continuous          continuous, or available-now for a bounded run
================  ==================  =========================================

The mode is resolved and the outer node checked once, before the stream
starts; a mode name that is not a known spelling still selects the
envelope conversion, with a warning.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from relayform.operators import modes as M
from relayform.session import build_session, checkpoint_root
from relayform.streaming import convert_stream as S

log = logging.getLogger("relayform")

# Default settings of a converter deployment: mode, input topic, output topic.
DEFAULT_MODE = "xmlToJson"
DEFAULT_INPUT = "incoming.op.msgs"
DEFAULT_OUTPUT = "modify.op.msgs"
DEFAULT_APP = "relayform-converter"


def start_from(spark: SparkSession, env: Mapping[str, str]) -> StreamingQuery:
    """Start the job the settings in ``env`` describe; returns the running query."""
    mode = env.get("MODE", DEFAULT_MODE)
    resolved = M.resolve(mode, env.get("XML_OUTER_NODE", ""))
    if M.is_fallback(mode):
        log.warning("mode %r is not a known name; it selects %s", mode, resolved.converter)
    conversion = M.conversion_for(resolved)
    app = env.get("APP_NAME", DEFAULT_APP)
    source = env.get("INPUT_KAFKA_TOPIC", DEFAULT_INPUT)
    sink = env.get("OUTPUT_KAFKA_TOPIC", DEFAULT_OUTPUT)
    policy = env.get("BAD_RECORDS", "fail")
    checkpoint = os.path.join(checkpoint_root(spark), "relayform", app, "checkpoint")
    brokers = env.get("KAFKA_BROKERS")
    if brokers:
        job = S.StreamJob(app, source, conversion, sink, checkpoint, policy)
        return S.start_kafka(spark, job, brokers, sink, sink + ".quarantine", source)
    job = S.StreamJob(app, source, conversion, sink, checkpoint, policy)
    bounded = env.get("TRIGGER", "continuous") == "available-now"
    return S.start(spark, job, available_now=bounded, processing_time=None if bounded else "10 seconds")


def main() -> None:
    spark = build_session(app_name=os.environ.get("APP_NAME", DEFAULT_APP))
    start_from(spark, os.environ).awaitTermination()


if __name__ == "__main__":
    main()
