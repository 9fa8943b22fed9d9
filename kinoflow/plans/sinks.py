"""Where jobs keep their outputs, and how they write them.

Outputs live below the shared folder named by ``spark.checkpoint.dir``, in a
folder derived from the input folder, so rerunning a job on the same input
replaces its earlier output instead of adding to it.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinoflow.session import fresh_dir, shared_dir


def output_dir(spark: SparkSession, base: str, name: str) -> str:
    """Stable output folder of ``name`` for the tables below ``base``."""
    tag = hashlib.sha1(base.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/kinoflow/out-{tag}/{name}"


def new_snapshot_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for a new snapshot, never the one a plan is reading."""
    return fresh_dir(spark, name)


def write_table(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def written_once(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder and read back, so that several later steps,
    and a lost executor, read the files instead of computing it again."""
    path = new_snapshot_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_back(spark: SparkSession, path: str, fmt: str = "parquet", schema=None) -> DataFrame:
    """Read an output back; with ``schema`` an empty output reads as no rows."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def replace_runs(df: DataFrame, path: str, runs: DataFrame) -> DataFrame:
    """Make ``df`` the only rows of all ``runs`` below ``path``; return every run's rows.

    Each attempt adds a folder of its own and a list of the runs it covers. A
    run's rows are those of the latest attempt that covers it, so a rerun that
    yields nothing also replaces what was there, and an interrupted attempt
    changes nothing.
    """
    spark = df.sparkSession
    attempt = F.lit(f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}")
    rows = df.withColumn("attempt", attempt)
    rows.write.mode("append").partitionBy("attempt", "run_id").parquet(f"{path}/rows")
    covered = runs.select("run_id").distinct().withColumn("attempt", attempt)
    covered.write.mode("append").parquet(f"{path}/attempts")
    latest = spark.read.schema(covered.schema).parquet(f"{path}/attempts")
    latest = latest.groupBy("run_id").agg(F.max("attempt").alias("attempt"))
    written = spark.read.schema(rows.schema).parquet(f"{path}/rows")
    return written.join(latest, ["run_id", "attempt"], "left_semi").select(*df.columns)
