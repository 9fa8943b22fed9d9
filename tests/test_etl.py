"""The batch ETL over three hand-written crawls: one passes all rules, one some, one too few."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from kinoflow.operators import ingest, quality
from kinoflow.plans import etl_jobs, ingest_jobs, sinks

PAGE = "run_id string, feed string, page int, fetched_at timestamp, http_status int, body string"
EVENT = (
    "run_id string, event_ts timestamp, pipeline_step string, status string, rows_processed bigint, error_message string, "
    "validation_success boolean, validation_run_id string, total_rules bigint, passed_rules bigint, failed_rules bigint, "
    "success_percent double, validation_details string"
)
CATALOG = (
    "item_id bigint, title string, title_english string, genres array<string>, score double, members bigint, popularity bigint, rank bigint, "
    "aired_from timestamp, aired_to timestamp, status string, episodes bigint, duration string, rating string, studios array<string>, "
    "year bigint, season string, image_url string, synopsis string, processed_at timestamp, run_id string"
)


def at(day, hour=0):
    return dt.datetime(2026, 5, day, hour)


def record(item, title, **fields):
    aired = {"from": "2020-04-01T00:00:00+00:00"}
    return {"mal_id": item, "title": title, "status": "Finished Airing", "score": 7.5, "members": 10, "episodes": 12, "aired": aired, **fields}


def page(run, day, number, records, more=False):
    body = json.dumps({"pagination": {"has_next_page": more}, "data": records})
    return run, "top/anime", number, at(day, number), 200, body


def catalog_row(item, title, score=1.0):
    return (item, title, None, [], score, 1, None, None, None, None, "Unknown", None, None, None, [], None, None, None, None, at(1), "old")


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("etl"))
    # "warn" repeats an item; "fail" breaks three of the 13 rules: status, title length and repeated items.
    junk = [record(9, "y" * 600, status="?", aired=None), record(9, "y" * 600, status="?", aired=None)]
    pages = [
        page("pass", 10, 1, [record(1, " One ", score="8.5"), record(2, "Two", synopsis="N/A"), {"mal_id": 3}], more=True),
        page("pass", 10, 2, [record(4, "Far", aired=None, year=2032)]),
        page("warn", 11, 1, [record(1, "One again", score=None), record(1, "One last", score=6)]),
        page("fail", 12, 1, junk),
    ]
    for table in ("feed_pages", "crawl_pages"):
        spark.createDataFrame(pages, PAGE).write.parquet(f"{folder}/{table}.parquet")
    stored = [catalog_row(1, "stored one"), catalog_row(7, "stored seven")]
    spark.createDataFrame(stored, CATALOG).write.parquet(f"{folder}/catalog_current.parquet")
    spark.createDataFrame(stored, CATALOG).write.parquet(f"{folder}/catalog_history.parquet")
    none = [None] * 5
    events = [
        ("pass", at(10), "EXTRACT", "RUNNING", None, None, None, None, *none),
        ("pass", at(10, 1), "VALIDATION", "RUNNING", 5, "slow", True, "v1", 9, 9, 0, 100.0, "{}"),
        ("pass", at(10, 2), "LOAD", "SUCCESS", 3, None, None, None, *none),
        ("gone", at(9), "EXTRACT", "RUNNING", 1, None, None, None, *none),
        ("gone", at(9), "EXTRACT", "FAILED", None, "broken", False, "v2", 4, 1, 3, 25.0, "{}"),
        ("open", at(8), "EXTRACT", "RUNNING", None, None, None, None, *none),
    ]
    spark.createDataFrame(events, EVENT).write.parquet(f"{folder}/run_events.parquet")
    return folder


def rows(frame, *columns):
    return {tuple(r) for r in (frame.select(*columns) if columns else frame).collect()}


@pytest.mark.parametrize(("changed", "kept"), [
    ({}, True), ({"year": 1899}, False), ({"year": 1900}, True), ({"year": 2031}, True), ({"year": 2032}, False), ({"year": None}, True),
    ({"score": 10.0}, True), ({"score": 10.5}, False), ({"score": float("nan")}, False), ({"score": None}, True), ({"item_id": 0}, False),
    ({"item_id": None}, False), ({"title": ""}, False), ({"title": None}, False), ({"episodes": -1}, False), ({"episodes": 0}, True),
])
def test_range_rules(spark, changed, kept):
    row = {"item_id": 1, "title": "t", "score": 5.0, "year": 2000, "episodes": 1, "fetched_at": dt.datetime(1970, 4, 6), **changed}
    frame = spark.createDataFrame([tuple(row.values())], "item_id bigint, title string, score double, year bigint, episodes bigint, fetched_at timestamp")
    assert ingest.filter_valid(frame).count() == kept


def test_gate_and_summaries_of_each_run(spark, base):
    assert rows(etl_jobs.quality_gate(spark, base), "run_id", "verdict", "load") == {("pass", "PASS", True), ("warn", "WARN", True), ("fail", "FAIL", False)}
    summaries = {r.run_id: (r.total_rules, r.passed_rules, r.failed_rules, r.success, r.failed_list) for r in etl_jobs.summarize_suite(spark, base).collect()}
    assert summaries == {
        "pass": (13, 13, 0, True, []), "warn": (13, 12, 1, False, ["item_id_unique"]),
        "fail": (13, 10, 3, False, ["item_id_unique", "status_in_set", "title_length"]),
    }
    counts = rows(etl_jobs.run_summary(spark, base))
    assert counts == {("pass", 4, 3, 2, 2, 2 / 3, 7200.0), ("warn", 2, 2, 2, 2, 1.0, None), ("fail", 2, 2, 2, 0, 1.0, None)}


def test_run_log(spark, base):
    found = {r.run_id: r for r in etl_jobs.fold_run_log(spark, base).collect()}
    done, gone, still = found["pass"], found["gone"], found["open"]
    assert (done.start_time, done.end_time, done.status, done.rows_processed, done.error_message) == (at(10), at(10, 2), "SUCCESS", 3, None)
    assert (done.pipeline_step, done.validation_run_id, done.total_rules, done.success_percent) == ("EXTRACT", "v1", 9, 100.0)
    assert (gone.start_time, gone.end_time, gone.status, gone.rows_processed, gone.error_message) == (at(9), at(9), "FAILED", None, "broken")
    assert (still.end_time, still.status, still.validation_run_id) == (None, "RUNNING", None)
    recent = [(r.position, r.run_id, r.validation_state) for r in etl_jobs.recent_runs(spark, base).orderBy("position").collect()]
    assert recent == [(1, "pass", "passed"), (2, "gone", "failed"), (3, "open", "not run")]
    assert rows(etl_jobs.attach_validation(spark, base)) == {
        ("pass", "SUCCESS", True, 13, 13, 0, 100.0), ("gone", "FAILED", False, 4, 1, 3, 25.0), ("open", "RUNNING", None, None, None, None, None),
    }


def test_catalog_history_and_upsert(spark, base):
    loaded = {(1, "One last", 6.0, at(11, 1), "warn"), (2, "Two", 7.5, at(10, 1), "pass"), (7, "stored seven", 1.0, at(1), "old")}
    for _ in range(2):  # a rerun replaces, never adds
        assert rows(etl_jobs.catalog_etl_run(spark, base), "item_id", "title", "score", "processed_at", "run_id") == loaded
        appended = [(r.run_id, r.item_id, r.title[:8]) for r in etl_jobs.append_history(spark, base).where("run_id <> 'old'").collect()]
        assert sorted(appended) == sorted([
            ("pass", 1, "One"), ("pass", 2, "Two"), ("warn", 1, "One agai"), ("warn", 1, "One last"), ("fail", 9, "yyyyyyyy"), ("fail", 9, "yyyyyyyy"),
        ])
    history = spark.read.parquet(f"{sinks.output_dir(spark, base, 'history_of_loaded_runs')}/rows")
    assert {r.run_id for r in history.select("run_id").distinct().collect()} == {"pass", "warn"}
    # The upsert takes the latest run without a gate.
    merged = rows(etl_jobs.upsert_catalog(spark, base), "item_id", F.substring("title", 1, 12), "run_id")
    assert merged == {(1, "stored one", "old"), (7, "stored seven", "old"), (9, "y" * 12, "fail")}
    metrics = spark.read.parquet(f"{sinks.output_dir(spark, base, 'upsert_metrics')}/rows")
    assert rows(metrics, "run_id", "input_rows", "distinct_items") == {("fail", 2, 1)}


def test_import_metrics_keep_one_row_per_run(spark, base):
    for _ in range(2):
        found = etl_jobs.import_metrics(spark, base).collect()
        assert len(found) == 3 and set(map(tuple, found)) == {
            ("pass", 2, 2, True, 1, 1, 0, 3), ("warn", 2, 1, True, 0, 1, 0, 3), ("fail", 2, 1, False, 0, 0, 0, 3),
        }


def test_scans_archive_and_items(spark, base):
    first = rows(ingest_jobs.dedupe_first(spark, base))
    assert first == {("pass", 1, "top/anime", 1, 0, "One"), ("pass", 2, "top/anime", 1, 1, "Two"), ("pass", 4, "top/anime", 2, 0, "Far"),
                     ("warn", 1, "top/anime", 1, 0, "One again"), ("fail", 9, "top/anime", 1, 0, "y" * 600)}
    raw = ingest_jobs.land_raw(spark, base).where("run_id = 'pass'")
    assert rows(raw, "page", "pos", "item_id", "source", "ingested_at") == {(1, p, p + 1, "top/anime", at(10, 1)) for p in range(3)} | {(2, 0, 4, "top/anime", at(10, 1))}
    items = ingest_jobs.project_items(spark, base).where("run_id = 'pass'")
    assert rows(items, "item_id", "title", "description", "score", "year") == {
        (1, " One ", None, None, None), (2, "Two", "N/A", 7.5, None), (3, None, None, None, None), (4, "Far", None, 7.5, 2032),
    }


#: Each rule with values that pass and values that fail.
RULES = [
    ("exists", {}, [1], None), ("not_null", {}, [1, 2], [1, None]), ("between", {"low": 0, "high": 5}, [0, 5, None], [6, 1]),
    ("in_set", {"values": (1, 2)}, [1, 2, None], [3]), ("unique", {}, [1, 2, None, None], [1, 1]), ("row_count", {"low": 1, "high": 2}, [1], [1, 2, 3]),
]


def test_rules_pass_and_fail(spark):
    batches, rules = [], []
    for i, (kind, bounds, good, bad) in enumerate(RULES):
        rules.append(quality.Rule(str(i), kind, None if kind == "row_count" else "x", **bounds))
        batches += [(f"{i} {verdict}", x) for verdict, values in (("good", good), ("bad", bad or [])) for x in values]
    frame = spark.createDataFrame(batches, "batch string, x int")
    found = quality.run_suite(frame, frame.select("batch").distinct(), "batch", [*rules, quality.Rule("none", "exists", "y")]).collect()
    verdicts = {r.batch: r.success for r in found if r.batch.split()[0] == r.rule}
    assert verdicts == {b: b.endswith("good") for b, _ in batches}
    assert not any(r.success for r in found if r.rule == "none")
