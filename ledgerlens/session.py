"""Session settings and the shared work folder.

The operators assume a UTC session time zone: calendar days, months and years of a
timestamp are taken in UTC.  ``use_utc`` sets that on an existing session and
``build_session`` creates a session with the settings the jobs rely on.

Jobs that write tables or cut lineage put their files under the folder the cluster names
in ``spark.checkpoint.dir`` (a shared file system on a cluster).  ``work_dir`` reads that
setting from the session and only picks a private folder when it is unset on a local
master, as in tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def build_session(master: str = "local[*]", app_name: str = "ledgerlens", **conf: str) -> SparkSession:
    """Create (or reuse) a session with UTC time, AQE and microsecond Parquet timestamps."""
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = {**SESSION_SETTINGS, "spark.ui.enabled": "false", **conf}
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Apply the session-level settings the operators rely on to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        if key in ("spark.sql.adaptive.enabled", "spark.sql.adaptive.coalescePartitions.enabled"):
            continue
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting a private one only for local masters."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder so jobs can write "
            "their tables and checkpoints where every executor sees them"
        )
    local = tempfile.mkdtemp(prefix="ledgerlens-")
    sc.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/ledgerlens-work/{job}/{uuid.uuid4().hex}"
