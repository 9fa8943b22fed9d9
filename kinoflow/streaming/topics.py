"""Ingest a topic of popularity messages in the broker's own record form.

A record has ``key`` and ``value`` as bytes, ``partition``, ``offset`` and
``timestamp``. That is what Spark's Kafka source delivers, so its stream can be
passed as it is; so can any other stream with these columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinoflow.operators import live
from kinoflow.session import prepare
from kinoflow.streaming.common import write_batch
from kinoflow.streaming.live import log_messages, loggable


def messages_of(records: DataFrame) -> DataFrame:
    """Broker records as popularity messages."""
    return records.select(
        F.col("partition").cast("int").alias("topic_partition"), F.col("offset").cast("bigint").alias("msg_offset"),
        F.col("key").cast("string").alias("msg_key"), F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("arrival_ts"),
    )


def _account(batch: DataFrame, new: DataFrame) -> DataFrame:
    """What became of the batch's records, by partition."""
    stored = F.col("reason").isNull()
    counts = new.groupBy("topic_partition").agg(F.count_if(stored).alias("stored"), F.count_if(~stored).alias("rejected"))
    records = batch.groupBy("topic_partition").agg(
        F.count("*").alias("records"), (F.max("msg_offset") + 1).alias("next_offset"), F.max("last_update").alias("newest")
    )
    return records.join(counts, "topic_partition", "left").fillna(0, ["stored", "rejected"])


def ingest_records(records: DataFrame, folder: str) -> DataFrame:
    """Process what the stream holds now and return the account of every partition.

    Below ``folder``: ``events`` is the log of live events, ``rejects`` has bad
    messages with a reason, ``account`` has one row per batch and partition. The
    checkpoint is there too, so the next call goes on where this one stopped. A
    record that comes again, however late, counts as redelivered.

    Columns: topic_partition, records, redelivered, stored, rejected,
    next_offset (where to resume), newest (timestamp).
    """
    spark = records.sparkSession
    prepare(spark)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = loggable(batch).persist()
        new = log_messages(batch, batch_id, f"{folder}/events", f"{folder}/rejects")
        write_batch(_account(batch, new), f"{folder}/account", batch_id)
        new.unpersist()
        batch.unpersist()

    query = (
        live.classify_messages(messages_of(records)).writeStream.foreachBatch(sink)
        .option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    sums = spark.read.parquet(f"{folder}/account").groupBy("topic_partition").agg(
        *(F.sum(c).alias(c) for c in ("records", "stored", "rejected")), *(F.max(c).alias(c) for c in ("next_offset", "newest"))
    )
    redelivered = (F.col("records") - F.col("stored") - F.col("rejected")).alias("redelivered")
    return sums.select("topic_partition", "records", redelivered, "stored", "rejected", "next_offset", "newest")
