"""Spark session settings the product-record jobs rely on.

Every job works on JSON text whose objects may repeat a key; Python's parser
keeps the last value, so the session must let variant parsing and map
building keep the last duplicate instead of failing.  ``configure`` sets the
runtime SQL options that the jobs need and is safe to call on any session.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Runtime SQL options required by the record parsers and writers.
REQUIRED_SQL_CONF = {
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}

# Options recommended for large inputs; they only change how a plan runs.
RECOMMENDED_SQL_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def configure(spark: SparkSession) -> SparkSession:
    """Set the runtime options the jobs depend on; returns the same session."""
    for key, value in REQUIRED_SQL_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(master: str | None = None, app_name: str = "prodflow", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the required and recommended options.

    On a cluster, leave ``master`` unset and pass ``spark.checkpoint.dir`` pointing
    at shared storage; jobs place their working folders there.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        **RECOMMENDED_SQL_CONF,
        **REQUIRED_SQL_CONF,
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        **conf,
    }
    for key, value in settings.items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is unset and Spark runs in local mode, a fresh local folder
    is created and installed as the checkpoint directory.  On a cluster an unset
    setting is an error: working data must live on storage every executor sees.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        # Sessions without a SparkContext handle (Spark Connect) name the folder in their conf.
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise RuntimeError("spark.checkpoint.dir must name a shared folder")
        return configured
    current = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir() or current
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    local = tempfile.mkdtemp(prefix="prodflow-checkpoints-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the checkpoint root for one run's outputs."""
    root = checkpoint_root(spark)
    return os.path.join(root.rstrip("/"), "work", f"{label}-{uuid.uuid4().hex[:12]}")
