"""Session settings and scratch locations shared by every job."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Event times carry no zone; every job reads them as UTC.
UTC = "UTC"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs rely on to an existing session.

    Windows on TIMESTAMP values align to the session zone, so the zone is pinned
    to UTC; reading zone-less event times as UTC is then a plain cast. ANSI
    arithmetic makes a 64-bit overflow in a sum fail the job instead of
    wrapping around.
    """
    spark.conf.set("spark.sql.session.timeZone", UTC)
    spark.conf.set("spark.sql.ansi.enabled", "true")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs keep their outputs, state and written tables below it so that they
    survive the loss of any executor. On a cluster the folder must be named;
    only a ``local[...]`` session, where one machine is the whole cluster, gets
    a fresh local folder when none is set.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="hourwise-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return str(root).rstrip("/")


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/hourwise/{label}-{uuid.uuid4().hex[:12]}"
