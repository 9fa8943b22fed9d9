"""Intermediate tables and plain files in the folder all executors share."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from kinoflow.session import fresh_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps read the files, so a lost executor costs a reread and not a
    recomputation of everything before.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def rows_per_batch(spark: SparkSession, rows: int) -> Iterator[None]:
    """Hand at most ``rows`` at a time to Python, for jobs that run inside."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, rows)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def shared_uri(spark: SparkSession, name: str) -> str:
    """A new folder below the shared one as a URI that tasks can write to."""
    path = fresh_dir(spark, name)
    return path if ":" in path else f"file://{path}"


def save_array(folder: str, name: str, values: np.ndarray) -> str:
    """Write the raw array from a task; a repeated task writes a file of its own."""
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    path = f"{root}/{name}-{uuid.uuid4().hex[:12]}"
    with store.open_output_stream(path) as out:
        out.write(memoryview(np.ascontiguousarray(values)).cast("B") if values.size else b"")
    return f"{folder}/{path.rpartition('/')[2]}"


def map_array(uri: str, dtype: str) -> np.ndarray:
    """Memory-map an array of ``save_array``.

    A mounted folder is mapped in place. From another store the file is copied
    into the worker's own temporary folder; its name goes at once, so nothing
    stays behind when the worker ends.
    """
    store, path = fs.FileSystem.from_uri(uri)
    if not store.get_file_info(path).size:
        return np.empty(0, dtype)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, dtype, "r")
    fd, copy = tempfile.mkstemp()
    with os.fdopen(fd, "wb") as out, store.open_input_stream(path) as source:
        while block := source.read(1 << 24):
            out.write(block)
    mapped = np.memmap(copy, dtype, "r")
    os.unlink(copy)
    return mapped
