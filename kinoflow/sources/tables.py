"""Read the catalog tables from a folder of Parquet files.

Each table is one ``<name>.parquet`` file or folder. Times are stored as UTC
wall-clock values without a zone; they are exposed as ``timestamp`` in a UTC
session so that the jobs compare and format them the same way everywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kinoflow.session import prepare


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` below folder ``base``, zone-less times as timestamps."""
    prepare(spark)
    df = spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")
    cols = [
        F.col(f.name).cast(T.TimestampType()).alias(f.name)
        if isinstance(f.dataType, T.TimestampNTZType)
        else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*cols)
