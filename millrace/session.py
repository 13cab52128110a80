"""Session construction and shared working folders.

Jobs that cut lineage or keep state between runs write under the folder
named by ``spark.checkpoint.dir``; on a cluster that setting names shared
storage, so every executor can read what another wrote.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app: str = "millrace", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    Times are wall-clock values, so the session zone is pinned to UTC; AQE
    is on so joins and aggregates re-plan from runtime sizes.
    """
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state, from the session."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    current = spark.sparkContext.getCheckpointDir()
    if not root and current:
        return current.rstrip("/")
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    if current is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A fresh folder below the checkpoint root for one job run."""
    return "/".join([checkpoint_root(spark), "millrace", *parts, uuid.uuid4().hex])
