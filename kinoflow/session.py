"""Session settings the jobs rely on, and the shared folder they write into."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings every job needs.

    Times in the tables are UTC wall-clock values, so the session zone is UTC.
    JSON objects with a repeated key keep the last value, as the source's
    parsers do.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write their sinks, stream checkpoints and lineage cuts below it. The
    setting is read from the session; it must point at storage every executor
    can reach.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at storage every executor can reach"
            )
        # A single-machine session has no shared storage to name; use a fresh
        # folder of its own.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="kinoflow-"))
        path = sc.getCheckpointDir()
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared folder for one job run."""
    return f"{shared_dir(spark)}/kinoflow/{name}-{uuid.uuid4().hex[:12]}"
