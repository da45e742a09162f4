"""Session settings and the shared work folder.

Jobs that write (streams, checkpoints, quarantines, merged tables) put
their files under the cluster's shared checkpoint folder, the one named by
``spark.checkpoint.dir``.  It is read from the session, never invented:
a machine-local temporary folder would vanish with an executor.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "relayform", **conf) -> SparkSession:
    """A session with the settings conversions rely on.

    UTC session time (hours and windows are UTC), adaptive execution on,
    and the web UI off.  Arrow batches for the XML step are capped at 2,048
    records: messages can be tens of KB, and the default 10,000 would put
    hundreds of MB into one Python worker at a time.  Extra ``conf`` items
    are applied as given.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "2048",
    }
    settings.update(conf)
    for k, v in settings.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Taken from ``spark.checkpoint.dir``, else the context's checkpoint
    folder, else the session's streaming checkpoint root, else a folder in
    the warehouse (shared storage on a cluster).  Never a local temp folder.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.streaming.checkpointLocation", None)
    if not root:
        root = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "_relayform")
    return root


def run_folder(spark: SparkSession, app_name: str) -> str:
    """A new folder for one run of application ``app_name`` under the checkpoint root."""
    return os.path.join(checkpoint_root(spark), "relayform", app_name, uuid.uuid4().hex)
