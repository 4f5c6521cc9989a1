"""Session settings and the shared work folder.

Jobs run on whatever session the caller provides; ``build_session`` only offers
the settings these jobs are tuned for (adaptive execution with skew-join
splitting and partition coalescing, UTC session time, no web UI).

Intermediate tables, stream checkpoints and job staging folders live under the
cluster's shared checkpoint folder, read from ``spark.checkpoint.dir``.  A
session that has none gets a fresh temporary folder only when it runs in local
mode; on a cluster the setting is required, because a machine-local folder is
not visible to other executors and does not survive their loss.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the booking and topic jobs are tuned for.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "lodgeguard", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """A session with the recommended settings; ``conf`` entries override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    When the setting is missing and the session runs in local mode, a fresh
    temporary folder is made and registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir()
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder when running on a cluster")
    root = tempfile.mkdtemp(prefix="lodgeguard-")
    sc.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A path, not yet existing, under the checkpoint folder for one run's files."""
    return f"{checkpoint_root(spark)}/lodgeguard/{label}-{uuid.uuid4().hex[:12]}"
