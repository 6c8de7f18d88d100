"""Session helpers: a configured SparkSession and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every job relies on. Times in the data are UTC; adaptive execution
#: coalesces small shuffle partitions and splits skewed ones at run time.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def get_session(master: str | None = None, app_name: str = "lotlens",
                conf: dict[str, str] | None = None) -> SparkSession:
    """Return a SparkSession with the settings the jobs expect.

    ``master`` is only set when given, so a cluster launcher keeps its own.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    It must be visible to every executor (HDFS, object store or a shared mount).
    When the setting is absent, as in a local test session, a fresh local folder
    is made and recorded in the session so that later calls agree.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if not configured and current:
        return current.rstrip("/")
    if not configured:
        if not spark.sparkContext.master.startswith("local") \
                or spark.sparkContext.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that every executor sees")
        configured = tempfile.mkdtemp(prefix="lotlens-")
        try:
            spark.conf.set("spark.checkpoint.dir", configured)
        except Exception:
            # Some deployments refuse core settings at run time; the folder set
            # on the context below is what later calls read back.
            pass
    if not current:
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under :func:`shared_dir` for one run's output."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
