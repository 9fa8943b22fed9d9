"""The batch ETL: landed pages -> raw archive -> cleaned, validated batches ->
quality gate -> current catalog snapshot and history, with a folded run log.

Each step that several later steps read is written once to the shared folder
and read back, which cuts the lineage: the page scan and JSON parse run once
however many sinks follow, and a lost executor recomputes from the written
table rather than from the raw pages.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kinoflow.operators import catalog as cat
from kinoflow.operators import ingest, quality, runs
from kinoflow.plans import sinks
from kinoflow.sources import read_table

SEASON_RANK_VIEW = "top_anime_by_season"


def suite_for_runs(valid: DataFrame, run_starts: DataFrame) -> DataFrame:
    """The 13-rule suite evaluated on every run's valid batch."""
    groups = run_starts.select("run_id", "as_of")
    rules = quality.catalog_suite(F.year(F.col("as_of")) + 5)
    return quality.run_suite(valid, groups, "run_id", rules)


def run_quality(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Per-run rule results, summaries and gate verdicts for the tables below ``base``."""
    from kinoflow.plans.ingest_jobs import valid_rows

    pages = read_table(spark, base, "feed_pages")
    results = suite_for_runs(valid_rows(spark, base), ingest.run_start_times(pages))
    summary = quality.summarize_suite(results, "run_id")
    return results, summary, quality.quality_gate(summary)


def run_suite(spark: SparkSession, base: str) -> DataFrame:
    """The saved suite on each run's valid batch, one row per rule."""
    results, _, _ = run_quality(spark, base)
    return results.select(
        "run_id", "rule", "column_name", "element_count", "missing_count", "unexpected_count",
        "unexpected_percent", "success",
    )


def summarize_suite(spark: SparkSession, base: str) -> DataFrame:
    """Totals, percent passed and failed rules of each run's suite."""
    _, summary, _ = run_quality(spark, base)
    return summary.select(
        "run_id", "total_rules", "passed_rules", "failed_rules", "success_percent", "success", "failed_list"
    )


def quality_gate(spark: SparkSession, base: str) -> DataFrame:
    """Per run: PASS, WARN or FAIL, and whether the batch loads."""
    _, _, gate = run_quality(spark, base)
    return gate.select("run_id", "success_percent", "verdict", "load")


def fold_run_log(spark: SparkSession, base: str) -> DataFrame:
    """One log row per run from the appended run events."""
    return runs.fold_run_log(read_table(spark, base, "run_events"))


def attach_validation(spark: SparkSession, base: str) -> DataFrame:
    """The run log with validation fields replaced by fresh suite summaries."""
    _, summary, _ = run_quality(spark, base)
    out = runs.attach_validation(fold_run_log(spark, base), summary)
    return out.select(
        "run_id", "status", "validation_success", "total_rules", "passed_rules", "failed_rules",
        "success_percent",
    )


def recent_runs(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ten newest runs by start time with their validation state."""
    out = runs.recent_runs(fold_run_log(spark, base), k)
    return out.select(
        "position", "run_id", "start_time", "end_time", "status", "rows_processed", "validation_state"
    )


def run_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per run: records extracted, transformed, valid and loaded, validation rate, duration."""
    pages = read_table(spark, base, "feed_pages")
    starts = ingest.run_start_times(pages)
    classified = ingest.classify_records(ingest.scan_pages(pages))
    counts = classified.groupBy("run_id").agg(
        F.count("*").alias("extracted"), F.count_if(F.col("reason").isNull()).alias("transformed")
    )
    clean = ingest.normalize_classified(classified, ["run_id", "feed", "page", "pos", "fetched_at"])
    valid = ingest.filter_valid(clean)
    valid_n = valid.groupBy("run_id").agg(F.count("*").alias("valid"))
    gate = quality.quality_gate(quality.summarize_suite(suite_for_runs(valid, starts), "run_id"))
    log_rows = runs.fold_run_log(read_table(spark, base, "run_events"))
    z = F.lit(0).cast("bigint")
    out = (
        starts.select("run_id")
        .join(counts, "run_id", "left")
        .join(valid_n, "run_id", "left")
        .join(gate.select("run_id", "load"), "run_id", "left")
        .join(log_rows.select("run_id", "start_time", "end_time"), "run_id", "left")
    )
    transformed = F.coalesce(F.col("transformed"), z)
    valid_c = F.coalesce(F.col("valid"), z)
    return out.select(
        "run_id",
        F.coalesce(F.col("extracted"), z).alias("extracted"),
        transformed.alias("transformed"),
        valid_c.alias("valid"),
        F.when(F.coalesce(F.col("load"), F.lit(False)), valid_c).otherwise(z).alias("loaded"),
        F.coalesce(F.try_divide(valid_c.cast("double"), transformed.cast("double")), F.lit(0.0)).alias(
            "validation_rate"
        ),
        ((F.unix_micros("end_time") - F.unix_micros("start_time")) / F.lit(1e6)).alias("duration_seconds"),
    )


def _stamped(valid: DataFrame) -> DataFrame:
    """Valid rows conformed to the 21 catalog columns, stamped with the run's start."""
    return valid.withColumn("processed_at", F.col("as_of"))


def batch_winners(batch: DataFrame) -> DataFrame:
    """Per item the last row of the batch in fetch order (stamped rows)."""
    return ingest.last_per_key(
        batch.select(*cat.CATALOG_COLUMNS, "fetched_at", "pos", "feed", "page"),
        ["item_id"],
        ["processed_at", "fetched_at", "pos", "feed", "page"],
    ).select(*cat.CATALOG_COLUMNS)


def merge_into_catalog(catalog: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert ``batch`` (already stamped) into ``catalog`` by item id.

    Per item the last row in fetch order wins and replaces every column, NULLs
    included. The merge is an anti-join plus a union: no row of the catalog is
    rewritten unless its key is in the batch.
    """
    winners = batch_winners(batch)
    kept = catalog.select(*cat.CATALOG_COLUMNS).join(winners.select("item_id"), "item_id", "left_anti")
    return kept.unionByName(winners)


def upsert_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Merge the latest run's valid batch into the current catalog; the merged
    snapshot goes to a new folder, never over the one read. The batch's rows and
    distinct items are kept by run in the ``upsert_metrics`` table."""
    from kinoflow.plans.ingest_jobs import valid_rows

    starts = ingest.run_start_times(read_table(spark, base, "feed_pages"))
    run = starts.orderBy(F.col("as_of").desc(), F.col("run_id").desc()).limit(1)
    batch = sinks.written_once(_stamped(valid_rows(spark, base).join(run, "run_id")), "latest_batch")
    metrics = batch.groupBy("run_id").agg(F.count("*").alias("input_rows"), F.countDistinct("item_id").alias("distinct_items"))
    metrics = run.select("run_id").join(metrics, "run_id", "left").fillna(0)
    sinks.replace_runs(metrics, sinks.output_dir(spark, base, "upsert_metrics"), run)
    merged = merge_into_catalog(read_table(spark, base, "catalog_current"), batch)
    out = sinks.written_once(merged, "catalog_snapshot")
    return out.select("item_id", "title", "score", "members", "genres", "season", "year", "synopsis",
                      "processed_at", "run_id")


def append_history(spark: SparkSession, base: str) -> DataFrame:
    """Append every run's valid batch to the history, partitioned by run; appending
    a run again replaces its partition."""
    from kinoflow.plans.ingest_jobs import valid_rows

    pages = read_table(spark, base, "feed_pages")
    starts = ingest.run_start_times(pages)
    valid = _stamped(valid_rows(spark, base).join(starts, "run_id"))
    path = sinks.output_dir(spark, base, "history_of_all_runs")
    appended = sinks.replace_runs(valid.select(*cat.CATALOG_COLUMNS), path, starts)
    history = read_table(spark, base, "catalog_history").select(*cat.CATALOG_COLUMNS)
    return history.unionByName(appended).select(
        "item_id", "title", "score", "members", "year", "season", "processed_at", "run_id"
    )


def catalog_etl_run(spark: SparkSession, base: str, threshold: float = 80.0) -> DataFrame:
    """The whole batch ETL over every landed run, returning the final catalog.

    1. Scan the pages and archive every record per run (partitioned by run,
       replaced on rerun). Later steps read the archive, not the pages.
    2. Reject malformed records into a quarantine folder; clean and validate
       the rest; write the valid batches partitioned by run.
    3. Evaluate the 13-rule suite per run; write results and summaries.
    4. Runs under the gate load nothing. Loaded runs upsert in order of their
       start: per item the record of the latest loaded run (last in fetch
       order) replaces the catalog row. This is one ``max_by`` per item, not a
       loop over runs.
    5. Write the new snapshot, append the loaded batches to the history and
       fold the run events into the run log.
    """
    from kinoflow.session import prepare

    prepare(spark)

    def out(name: str) -> str:
        return sinks.output_dir(spark, base, name)

    pages = read_table(spark, base, "feed_pages")
    starts = ingest.run_start_times(pages)

    # 1. Raw archive, the single consumer of the page scan.
    archive = ingest.land_raw(ingest.scan_pages(pages), starts)
    records = sinks.replace_runs(archive, out("raw_records"), starts).withColumn(
        "rec", ingest.J.parse(F.col("raw_json"))
    )

    # 2. Rejects and valid batches.
    classified = ingest.classify_records(records)
    rejects = classified.where(F.col("reason").isNotNull()).select(
        "run_id", "feed", "page", "pos", "reason", "raw_json"
    )
    sinks.replace_runs(rejects, out("quarantine"), starts)
    clean = ingest.normalize_classified(classified, ["run_id", "feed", "page", "pos", "fetched_at"])
    valid = ingest.filter_valid(clean).join(starts, "run_id")
    valid = sinks.replace_runs(_stamped(valid), out("valid_batches"), starts)

    # 3. Quality results and summaries per run.
    results = suite_for_runs(valid.drop("as_of"), starts)
    summary = quality.summarize_suite(sinks.replace_runs(results, out("quality_results"), starts), "run_id")
    gate = quality.quality_gate(summary, threshold)
    loads = sinks.replace_runs(gate, out("quality_summary"), starts).where("load").select("run_id")

    # 4. Upsert the loaded runs; 5. snapshot, history, run log.
    loaded = valid.join(loads, "run_id", "left_semi")
    merged = merge_into_catalog(read_table(spark, base, "catalog_current"), loaded)
    snapshot = sinks.new_snapshot_dir(spark, "catalog_snapshot")
    sinks.write_table(merged.select(*cat.CATALOG_COLUMNS), snapshot)
    sinks.replace_runs(loaded.select(*cat.CATALOG_COLUMNS), out("history_of_loaded_runs"), starts)
    sinks.write_table(runs.fold_run_log(read_table(spark, base, "run_events")), out("run_log"))
    return sinks.read_back(spark, snapshot).select(*cat.CATALOG_COLUMNS)


def import_metrics(spark: SparkSession, base: str) -> DataFrame:
    """What every crawl adds to the catalog, changes in it and leaves alone.

    The metrics are kept in a table with one row per run; importing a run again
    replaces its row.
    """
    from kinoflow.plans.ingest_jobs import valid_rows

    starts = ingest.run_start_times(read_table(spark, base, "crawl_pages"))
    valid = sinks.written_once(valid_rows(spark, base, "crawl_pages"), "valid_crawls")
    gate = quality.quality_gate(quality.summarize_suite(suite_for_runs(valid, starts), "run_id")).select("run_id", "load")
    sizes = valid.groupBy("run_id").agg(F.count("*").alias("batch_rows"), F.countDistinct("item_id").alias("batch_items"))
    runs = starts.join(gate, "run_id", "left").join(sizes, "run_id", "left").fillna(0, ["batch_rows", "batch_items"])
    runs = sinks.written_once(runs.withColumn("loaded", F.coalesce("load", F.lit(False)) & (F.col("batch_rows") > 0)), "crawl_runs")
    last = ingest.last_per_key(valid, ["run_id", "item_id"], ["fetched_at", "feed", "page", "pos"])
    catalog = read_table(spark, base, "catalog_current")
    counts = cat.count_imports(catalog, last.join(runs.where("loaded").select("run_id", "as_of"), "run_id"), ingest.NORMALIZED_COLUMNS)
    counts = runs.join(counts, "run_id", "left").fillna(0, ["added", "changed", "unchanged"])
    so_far = F.sum("added").over(Window.orderBy("as_of", "run_id").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    counts = counts.crossJoin(catalog.agg(F.count("*").alias("items"))).select(
        "run_id", "batch_rows", "batch_items", "loaded", "added", "changed", "unchanged", (F.col("items") + so_far).alias("catalog_items")
    )
    return sinks.replace_runs(counts, sinks.output_dir(spark, base, "import_metrics"), starts)


def _publish(spark: SparkSession, base: str, database: str) -> None:
    """Create the database, the filled history table and the season-rank view where absent.

    The table is created over files that are already complete, so an
    interrupted call leaves no half-filled table.
    """
    location = sinks.output_dir(spark, base, "warehouse")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    if not spark.catalog.tableExists(f"{database}.catalog_history"):
        files = sinks.new_snapshot_dir(spark, "published_history")
        sinks.write_table(read_table(spark, base, "catalog_history").select(*cat.CATALOG_COLUMNS), files)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.catalog_history USING parquet LOCATION '{files}'")
    spark.sql(
        f"""CREATE VIEW IF NOT EXISTS {database}.{SEASON_RANK_VIEW} AS
        SELECT year, season,
               row_number() OVER (PARTITION BY year, season
                   ORDER BY score DESC, members DESC NULLS LAST, item_id, run_id) AS season_rank,
               item_id, run_id, title, title_english, score, members, popularity, rank,
               genres, studios, status, episodes
        FROM {database}.catalog_history
        WHERE year IS NOT NULL AND season IS NOT NULL AND score > 0 AND NOT isnan(score)"""
    )


def _database(base: str) -> str:
    """One database for each folder of tables."""
    return f"kinoflow_{zlib.crc32(base.rstrip('/').encode()):08x}"


def publish_history(spark: SparkSession, base: str, database: str | None = None) -> DataFrame:
    """Publish every load as a warehouse table and return its season ranking, a view.

    What exists is left alone: a second call changes nothing.
    """
    database = database or _database(base)
    _publish(spark, base, database)
    return spark.table(f"{database}.{SEASON_RANK_VIEW}")


def publish_tables(spark: SparkSession, base: str, database: str | None = None) -> DataFrame:
    """Publish the warehouse where absent and return the objects of its database."""
    database = database or _database(base)
    _publish(spark, base, database)
    return spark.sql(f"SHOW TABLES IN {database}").select(
        F.col("tableName").alias("object_name"), F.col("isTemporary").alias("is_temporary")
    )
