"""Spark session settings and shared storage locations used by the jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: no zone shifts on TIMESTAMP_NTZ, adaptive
# execution (runtime broadcast choice, partition coalescing, skew-join split).
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "comercia", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the package's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster-shared folder for job outputs and lineage cuts.

    The checkpoint folder the cluster names (``spark.checkpoint.dir`` or the one set
    on the SparkContext) comes first; the SQL warehouse folder is the fallback.
    """
    sc_dir = spark.sparkContext.getCheckpointDir()
    if sc_dir:
        return sc_dir.rstrip("/")
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder; return it."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    target = conf_dir or f"{shared_root(spark)}/comercia-checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder name under the shared root, unique to this run."""
    return f"{shared_root(spark)}/comercia-runs/{label}-{uuid.uuid4().hex[:12]}"


def new_namespace(label: str) -> str:
    """A fresh catalog database name, unique to this run."""
    return f"{label}_{uuid.uuid4().hex[:10]}"
