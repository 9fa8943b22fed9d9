"""Tables kept current by streams: any order of files, copies and restarts give the same result."""

import datetime as dt
import json

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from kinoflow.streaming import topics

DAY = dt.datetime(2026, 5, 1)
MESSAGE = "topic_partition int, msg_offset bigint, msg_key string, value string, arrival_ts timestamp"


def _at(hour):
    return DAY + dt.timedelta(hours=hour)


def _message(offset, hour, item, partition=0, **fields):
    """A made-up message."""
    value = json.dumps({"malId": item, "title": "live", "eventType": "SCORE_UPDATE", **fields})
    return partition, offset, str(item), value, _at(hour)


def _land(spark, folder, table, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/{table}.parquet")


def test_every_record_of_a_topic_is_accounted_for(spark, tmp_path):
    folder, schema = str(tmp_path / "records"), "key binary, value binary, partition int, offset bigint, timestamp timestamp"

    def record(partition, offset, hour, value=None):
        value = value or json.dumps({"malId": 5, "title": "t", "eventType": "SCORE_UPDATE"}).encode()
        return b"5", value, partition, offset, _at(hour)

    batches = [
        [record(0, 10, 1), record(0, 11, 2, b"{broken"), record(0, 10, 1), record(3, 7, 5)],
        [record(0, 11, 2, b"{broken"), record(0, 4, 0), record(3, 8, 6, b"\xff\xfe")],
    ]
    wants = [
        {(0, 3, 1, 1, 1, 12, _at(2)), (3, 1, 0, 1, 0, 8, _at(5))},
        {(0, 5, 2, 2, 1, 12, _at(2)), (3, 2, 0, 1, 1, 9, _at(6))},
    ]
    for rows, want in zip(batches, wants, strict=True):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
        for _ in range(2):  # the second time nothing is new
            found = topics.ingest_records(spark.readStream.schema(schema).parquet(folder), str(tmp_path / "out"))
            assert {tuple(r) for r in found.collect()} == want
    assert spark.read.parquet(str(tmp_path / "out/events")).count() == 3
    assert {r.reason for r in spark.read.parquet(str(tmp_path / "out/rejects")).collect()} == {"bad_json"}
