"""A published season ranking that follows the warehouse load by load.

Below the job's folder, ``ranking`` holds the ranked items, sorted by year and
season, ``moves`` the log of changed places, and ``loads`` which loads are applied. All loads that
are new are applied together, in order. They write new files only for the seasons
they change. Readers take the newest files of each season.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kinoflow.operators import catalog as cat
from kinoflow.plans import sinks
from kinoflow.sources import read_table
from kinoflow.streaming.common import read_batches, write_batch

_RANKING = "item_id bigint, year bigint, season string, score double, members bigint, season_rank int"
_PLACES = "prev_year bigint, prev_season string, prev_rank int, year bigint, season string, season_rank int"


def current_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """The published ranking: every season as the last load that changed it left it."""
    done = read_batches(spark, f"{folder}/loads", "run_id string").select("batch_id")
    seasons = read_batches(spark, f"{folder}/seasons", "year bigint, season string").join(done, "batch_id", "left_semi")
    newest = seasons.groupBy("year", "season").agg(F.max("batch_id").alias("batch_id"))
    rows = read_batches(spark, f"{folder}/ranking", _RANKING)
    return rows.join(newest, ["year", "season", "batch_id"], "left_semi").select(*cat.RANKING_COLUMNS)


def apply_loads(loads: DataFrame, folder: str) -> None:
    """Bring the ranking up to date with all ``loads`` and log the moves of each; those that are applied already change nothing.

    Loads go by their earliest ``processed_at``, then ``run_id``. However many
    there are, the work is done in one pass.
    """
    spark = loads.sparkSession
    known = read_batches(spark, f"{folder}/loads", "run_id string")
    order = loads.where("run_id is not null").groupBy("run_id").agg(F.min("processed_at").alias("at"))
    order = order.join(known, "run_id", "left_anti").select("run_id", F.row_number().over(Window.orderBy("at", "run_id")).alias("load")).persist()
    last, version = order.agg(F.max("load")).first()[0], known.agg(F.max("batch_id")).first()[0]
    if last is not None:
        version = 0 if version is None else version + 1
        loads = loads.join(F.broadcast(order), "run_id").dropDuplicates(["item_id", "load"])
        stays = cat.season_stays(current_ranking(spark, folder), loads).persist()
        seasons = stays.where("since > 0 or until is not null").select("year", "season").distinct()
        write_batch(seasons, f"{folder}/seasons", version)
        ranking = cat.season_rank(stays.where("until is null").join(seasons, ["year", "season"], "left_semi")).select(*cat.RANKING_COLUMNS)
        write_batch(ranking.sortWithinPartitions("year", "season", "season_rank"), f"{folder}/ranking", version)
        moves = cat.season_moves(stays, last).join(F.broadcast(order), "load").drop("load")
        # Only items that enter or leave a season can have a second row to be united with.
        stayed = (F.col("prev_rank").isNotNull() & F.col("season_rank").isNotNull()).cast("int")
        write_batch(moves.withColumn("stayed", stayed), f"{folder}/moves", version, "stayed")
        write_batch(order.select("run_id"), f"{folder}/loads", version)
        stays.unpersist()
    order.unpersist()


def apply_load(load: DataFrame, run_id: str, folder: str) -> None:
    """Bring the ranking up to date with one load and log the moves; a load that is applied already changes nothing."""
    state = load.select("item_id", "year", "season", "score", "members")
    apply_loads(state.withColumns({"run_id": F.lit(run_id), "processed_at": F.lit(None).cast("timestamp")}), folder)


def logged_moves(spark: SparkSession, folder: str) -> DataFrame:
    """One row per load and item whose place changed, with the old and the new place."""
    moves = read_batches(spark, f"{folder}/moves", f"item_id bigint, {_PLACES}, run_id string, stayed int")
    crossed = cat.whole_moves(moves.where("stayed = 0"), "run_id")
    return moves.where("stayed = 1").select(*crossed.columns).unionByName(crossed)


def season_rank_upkeep(spark: SparkSession, base: str) -> DataFrame:
    """Apply every load that is new to the published ranking; return the log of all moves."""
    folder = sinks.output_dir(spark, base, "season_ranking")
    loads = read_table(spark, base, "ranked_loads")
    apply_loads(loads.select("run_id", "processed_at", "item_id", "year", "season", "score", "members"), folder)
    return logged_moves(spark, folder).select(
        "run_id", "item_id", "prev_year", "prev_season", "prev_rank", "year", "season", "season_rank"
    )
