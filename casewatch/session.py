"""Session settings and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for: adaptive execution (coalescing, skew-join
# splitting, runtime broadcast choice), UTC dates, and ANSI-safe try_* casts.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}

# Temporary folders of local-mode sessions without a checkpoint folder, by application.
_local_roots: dict[str, str] = {}


def build_session(master: str | None = None, app_name: str = "casewatch", conf: dict[str, str] | None = None) -> SparkSession:
    """A SparkSession with the recommended settings; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that must cut lineage or keep state write there, so on a cluster the
    folder must be visible to every executor and must be configured.  Only a
    local-mode session (one machine) without the setting gets a fresh
    temporary folder of its own."""
    root = spark.conf.get("spark.checkpoint.dir", None) or _local_roots.get(spark.sparkContext.applicationId)
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    root = _local_roots[spark.sparkContext.applicationId] = tempfile.mkdtemp(prefix="casewatch-")
    spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd"))
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")
