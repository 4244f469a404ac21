"""Session helpers: building a session and locating the shared work folder.

Jobs write their outputs and lineage cuts under the folder the cluster names in
``spark.checkpoint.dir``. It is read from the session; only when it is unset (a
laptop or a test) is a folder chosen, under the session's warehouse directory.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

_SUBDIR = "tablerules"


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "tablerules", extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs are written for.

    Adaptive execution re-plans joins and coalesces shuffle partitions at run time,
    and its skew handling splits oversized join partitions (hot guests, hot
    services). The session time zone is pinned to UTC so wall-clock columns
    (``timestamp_ntz``) and dates never shift.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def workspace(spark: SparkSession) -> str:
    """The shared folder for job outputs: ``spark.checkpoint.dir`` of the session.

    When the session names none, one is set under the warehouse directory, so that
    ``DataFrame.checkpoint`` and the job outputs share a location.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        wh = spark.conf.get("spark.sql.warehouse.dir")
        base = wh.rstrip("/") + "/_checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of ``job`` inside the workspace."""
    return f"{workspace(spark)}/{_SUBDIR}/{job}-{uuid.uuid4().hex[:12]}"
