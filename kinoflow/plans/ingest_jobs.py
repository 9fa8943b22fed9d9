"""Ingest jobs over ``feed_pages``: scans, raw archive, rejects, cleaning, validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinoflow.operators import catalog, ingest
from kinoflow.plans import sinks
from kinoflow.sources import read_table


def _pages(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "feed_pages")


def _records(spark: SparkSession, base: str) -> DataFrame:
    return ingest.scan_pages(_pages(spark, base))


def scan_pages(spark: SparkSession, base: str) -> DataFrame:
    """Records of every (run, feed), paged with the source's stop rules."""
    return _records(spark, base).select(
        "run_id", "feed", "page", "pos", ingest.record_json(F.col("rec")).alias("record")
    )


def scan_season(spark: SparkSession, base: str, year: int = 2025, season: str = "fall") -> DataFrame:
    """Records of the first page of one season's feed, per run."""
    recs = ingest.scan_first_page(_pages(spark, base), f"seasons/{year}/{season}")
    return recs.select("run_id", "page", "pos", ingest.record_json(F.col("rec")).alias("record"))


GENRE_FEED_PREFIX = "anime?genres="


def scan_genre(spark: SparkSession, base: str, max_pages: int = 3) -> DataFrame:
    """Records of every genre feed, paged with a page limit."""
    pages = _pages(spark, base).where(F.col("feed").startswith(GENRE_FEED_PREFIX))
    recs = ingest.scan_pages(pages, max_pages=max_pages)
    return recs.select(
        "run_id",
        F.substring_index("feed", "=", -1).try_cast("bigint").alias("genre_id"),
        "page", "pos",
        ingest.record_json(F.col("rec")).alias("record"),
    )


def land_raw(spark: SparkSession, base: str) -> DataFrame:
    """Archive every scanned record per run; the archive is partitioned by run and
    a rerun replaces that run's partition."""
    pages = _pages(spark, base)
    raw = ingest.land_raw(ingest.scan_pages(pages), ingest.run_start_times(pages))
    path = sinks.output_dir(spark, base, "archived_records")
    return sinks.replace_runs(raw, path, ingest.run_start_times(pages)).select(
        "run_id", "feed", "page", "pos", "item_id", "raw_json", "source", "ingested_at"
    )


def reject_malformed(spark: SparkSession, base: str) -> DataFrame:
    """Records the cleaner cannot accept; written with their raw JSON to a quarantine folder."""
    rejects = ingest.reject_malformed(_records(spark, base)).select(
        "run_id", "feed", "page", "pos", "reason", ingest.record_json(F.col("rec")).alias("raw_json")
    )
    path = sinks.output_dir(spark, base, "rejected_records")
    runs = ingest.run_start_times(_pages(spark, base))
    return sinks.replace_runs(rejects, path, runs).select("run_id", "feed", "page", "pos", "reason")


def normalize_records(spark: SparkSession, base: str) -> DataFrame:
    """Accepted records flattened into the 19 cleaned catalog columns."""
    clean = ingest.normalize_records(_records(spark, base))
    return clean.select("run_id", "feed", "page", "pos", *ingest.NORMALIZED_COLUMNS)


def valid_rows(spark: SparkSession, base: str, table: str = "feed_pages") -> DataFrame:
    """Normalized rows that pass the range rules, with ``fetched_at`` kept for ordering."""
    return ingest.filter_valid(ingest.normalize_records(ingest.scan_pages(read_table(spark, base, table))))


def filter_valid(spark: SparkSession, base: str) -> DataFrame:
    """Normalized rows whose id, title, score, year and episodes pass the range rules."""
    return valid_rows(spark, base).select("run_id", "feed", "page", "pos", *ingest.NORMALIZED_COLUMNS)


def project_items(spark: SparkSession, base: str) -> DataFrame:
    """Raw records projected into the 11-column item shape."""
    items = ingest.project_items(_records(spark, base))
    return items.select(
        "run_id", "feed", "page", "pos", "item_id", "title", "description", "image_url", "genres",
        "episodes", "status", "score", "year", "rating", "studios",
    )


def dedupe_first(spark: SparkSession, base: str) -> DataFrame:
    """The first occurrence of each item id within each run's scanned records."""
    clean = ingest.normalize_records(_records(spark, base)).where(F.col("item_id").isNotNull())
    first = ingest.first_per_key(clean, ["run_id", "item_id"], ["fetched_at", "pos", "feed", "page"])
    return first.select("run_id", "item_id", "feed", "page", "pos", "title")


def crawl_change_log(spark: SparkSession, base: str) -> DataFrame:
    """New and changed items of every crawl, so that other systems load only those.

    The log is kept by run; a rerun replaces the rows of its runs.
    """
    runs = ingest.run_start_times(read_table(spark, base, "crawl_pages"))
    valid = valid_rows(spark, base, "crawl_pages")
    last = ingest.last_per_key(valid, ["run_id", "item_id"], ["fetched_at", "feed", "page", "pos"])
    batches = last.select("run_id", *ingest.NORMALIZED_COLUMNS).join(runs.select("run_id", "as_of"), "run_id")
    changes = catalog.load_changes(batches, ingest.NORMALIZED_COLUMNS)
    return sinks.replace_runs(changes, sinks.output_dir(spark, base, "crawl_changes"), runs)
