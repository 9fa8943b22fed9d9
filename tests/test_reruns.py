"""Late, repeated and replaced input, on small made-up tables."""

import datetime as dt
import json

import pandas as pd
import pytest

from kinoflow.operators import accounts, quality
from kinoflow.plans import sinks

DAY = dt.datetime(2026, 5, 1)


def _land(spark, folder, offsets):
    """Add a file with one made-up message per offset; the offset sets its hour of arrival."""
    def value(n):
        return json.dumps({"malId": n % 3 + 1, "title": f"t{n % 3}", "eventType": "SCORE_UPDATE", "timestamp": "x"})

    rows = [(0, n, str(n % 3 + 1), None if n == 13 else value(n), DAY + dt.timedelta(hours=n)) for n in offsets]
    schema = "topic_partition int, msg_offset bigint, msg_key string, value string, arrival_ts timestamp"
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/popularity_messages.parquet")


def test_a_rerun_without_rows_replaces_what_was_there(spark, tmp_path):
    runs = spark.createDataFrame([("a",), ("b",)], "run_id string")
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "run_id string, x int")
    path = str(tmp_path / "out")
    assert sinks.replace_runs(rows, path, runs).count() == 2
    left = sinks.replace_runs(rows.where("x > 5"), path, runs.where("run_id = 'a'"))
    assert [tuple(r) for r in left.collect()] == [("b", 2)]


def test_long_chains_of_requests_and_large_ids(spark):
    big = 9007199254740993
    stored = spark.createDataFrame(
        [(big, "u0", "e0@x.yz", DAY, DAY)], "user_id bigint, username string, email string, created_at timestamp, updated_at timestamp"
    )
    # Each registration shares its email or its name with the one before: one chain.
    rows = [(i, DAY, "register", None, f"u{(i + 1) // 2}", f"e{i // 2}@x.yz", None) for i in range(1, 201)]
    requests = spark.createDataFrame(
        rows, "request_id bigint, ts timestamp, kind string, user_id bigint, username string, email string, identifier string"
    )
    names, mails = {"u0"}, {"e0@x.yz"}
    for r in rows:
        if r[4] not in names and r[5] not in mails:
            names.add(r[4])
            mails.add(r[5])
    found = accounts.replay_requests(requests, stored).toPandas()
    assert set(found.username) == names and set(found.email) == mails
    assert big in set(found.user_id) and found.user_id.is_unique


@pytest.mark.parametrize("empty", [False, True])
def test_suite_counts_rows_of_each_batch(spark, empty):
    rules = [quality.Rule("some", "row_count", low=1, high=9), quality.Rule("named", "not_null", "name")]
    batches = spark.createDataFrame([] if empty else [("a", "x"), ("a", None)], "run_id string, name string")
    results = quality.run_suite(batches, spark.createDataFrame([("a",)], "run_id string"), "run_id", rules)
    found = {r.rule: (r.element_count, r.success) for r in results.collect()}
    assert found["some"] == ((0, False) if empty else (2, True))
    assert found["named"][0] == (0 if empty else 2)
