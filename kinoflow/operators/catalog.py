"""Catalog analytics: season rankings, top lists, genre and season trends.

All operators take a catalog-shaped DataFrame (``catalog_current`` or
``catalog_history``: item_id, title, genres, score, members, year, season,
processed_at, run_id, ...) and return a new DataFrame. Aggregations plan as a
partial (map-side) aggregate followed by one shuffle on the grouping keys.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinoflow.functions.aggregates import exact_avg

SEASON_ORDER = ["winter", "spring", "summer", "fall"]

CATALOG_COLUMNS = [
    "item_id", "title", "title_english", "genres", "score", "members", "popularity", "rank",
    "aired_from", "aired_to", "status", "episodes", "duration", "rating", "studios", "year",
    "season", "image_url", "synopsis", "processed_at", "run_id",
]


def _score_order() -> list[Column]:
    return [F.col("score").desc(), F.col("members").desc_nulls_last(), F.col("item_id").asc()]


def rankable(catalog: DataFrame) -> DataFrame:
    """Rows that take part in a season ranking: known year and season, score above 0."""
    return catalog.where(
        F.col("year").isNotNull() & F.col("season").isNotNull() & (F.col("score") > 0)
    )


def season_rank(catalog: DataFrame) -> DataFrame:
    """Number every rankable item within its (year, season).

    Order: score descending, members descending with NULL last, item id.
    """
    w = Window.partitionBy("year", "season").orderBy(*_score_order())
    return rankable(catalog).withColumn("season_rank", F.row_number().over(w))


def season_rank_of_loads(history: DataFrame) -> DataFrame:
    """The season ranking of a history, with the run id as the final tie-break.

    There are few seasons however long the history grows, so only the rows of
    one score are sorted in one place. The rows with a better score are counted
    from one number per score.
    """
    rows, keys = rankable(history), ["year", "season", "score"]
    ahead = Window.partitionBy("year", "season").orderBy(F.col("score").desc()).rowsBetween(Window.unboundedPreceding, -1)
    better = rows.groupBy(*keys).count().select(*keys, F.coalesce(F.sum("count").over(ahead), F.lit(0)).alias("better"))
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*_score_order(), "run_id"))
    ranked = rows.withColumn("place", place).join(better, keys)
    return ranked.withColumn("season_rank", (F.col("better") + F.col("place")).cast("int")).drop("better", "place")


def season_top(catalog: DataFrame, year: int, season: str, k: int = 10) -> DataFrame:
    """The first ``k`` ranks of one season. The season filter runs before the
    window, so only that season is sorted, and the rank limit plans as a
    per-partition group limit."""
    one = catalog.where((F.col("year") == F.lit(year)) & (F.col("season") == F.lit(season)))
    return season_rank(one).where(F.col("season_rank") <= k)


def top_by_score(catalog: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best-scored items, zero scores included; ``position`` 1 is the best."""
    scored = catalog.where(F.col("score").isNotNull() & ~F.isnan("score"))
    top = scored.orderBy(*_score_order()).limit(k)
    w = Window.orderBy(*_score_order())
    return top.withColumn("position", F.row_number().over(w))


def _exploded_genres(df: DataFrame, keep_null: bool) -> DataFrame:
    out = df.withColumn("genre", F.explode("genres"))
    return out if keep_null else out.where(F.col("genre").isNotNull())


def genre_stats(catalog: DataFrame) -> DataFrame:
    """Scored items per genre and their mean score; repeats in one array count again."""
    return (
        _exploded_genres(catalog.where(F.col("score").isNotNull()), keep_null=False)
        .groupBy("genre")
        .agg(F.count("*").alias("item_count"), exact_avg(F.col("score")).alias("avg_score"))
        .orderBy(F.col("item_count").desc(), F.col("genre"))
    )


def popular_genres(catalog: DataFrame, min_score: float = 7.0) -> DataFrame:
    """Genres of items scored at least ``min_score``: count, mean score, largest audience."""
    return (
        _exploded_genres(catalog.where(F.col("score") >= F.lit(min_score)), keep_null=False)
        .groupBy("genre")
        .agg(
            F.count("*").alias("item_count"),
            exact_avg(F.col("score")).alias("avg_score"),
            F.max("members").alias("max_members"),
        )
        .orderBy(F.col("item_count").desc(), F.col("genre"))
    )


def genre_trends(catalog: DataFrame) -> DataFrame:
    """Item count and mean score per (year, genre); unscored items count but are not averaged."""
    return (
        _exploded_genres(catalog, keep_null=True)
        .groupBy("year", "genre")
        .agg(F.count("*").alias("item_count"), exact_avg(F.col("score")).alias("avg_score"))
    )


def _season_position(c: Column) -> Column:
    return F.coalesce(
        F.array_position(F.array(*[F.lit(s) for s in SEASON_ORDER]), c), F.lit(len(SEASON_ORDER) + 1)
    )


def season_trends(catalog: DataFrame) -> DataFrame:
    """Per (year, season): items, mean score and mean members; newest year first,
    seasons in calendar order."""
    return (
        catalog.where(F.col("year").isNotNull() & F.col("season").isNotNull())
        .groupBy("year", "season")
        .agg(
            F.count("*").alias("item_count"),
            exact_avg(F.col("score")).alias("avg_score"),
            exact_avg(F.col("members")).alias("avg_members"),
        )
        .orderBy(F.col("year").desc(), _season_position(F.col("season")), F.col("season"))
    )


def recent_season_trends(catalog: DataFrame, since: int = 2020) -> DataFrame:
    """Per (year, season) from ``since`` on; items without a season form their own group."""
    return (
        catalog.where(F.col("year") >= F.lit(since))
        .groupBy("year", "season")
        .agg(F.count("*").alias("item_count"), exact_avg(F.col("score")).alias("avg_score"))
        .orderBy(F.col("year").desc(), F.col("season").asc_nulls_last())
    )


def monthly_load_trend(history: DataFrame, since: str) -> DataFrame:
    """Rows and mean score per calendar month of load time, from ``since`` on."""
    return (
        history.where(F.col("processed_at") >= F.lit(since).cast("timestamp"))
        .groupBy(F.to_date(F.date_trunc("month", "processed_at")).alias("month"))
        .agg(exact_avg(F.col("score")).alias("avg_score"), F.count("*").alias("item_count"))
        .orderBy("month")
    )


def genre_panel_counts(items: DataFrame, panel: list[str]) -> DataFrame:
    """Items holding each genre of a fixed panel (exact match), zeros kept.

    One pass computes every panel count at once; the single result row is then
    turned into one row per genre.
    """
    counts = items.agg(
        *[F.count_if(F.array_contains("genres", g)).alias(f"g{i}") for i, g in enumerate(panel)]
    )
    pairs = F.array(
        *[F.struct(F.lit(g).alias("genre"), F.col(f"g{i}").alias("item_count")) for i, g in enumerate(panel)]
    )
    return counts.select(F.inline(pairs))


def latest_per_item(history: DataFrame) -> DataFrame:
    """The latest history row of every item: greatest load time, then greatest run id.

    ``max_by`` aggregates partially before the shuffle, so an item loaded many
    times never gathers all its rows in one task.
    """
    cols = [c for c in history.columns]
    latest = history.groupBy("item_id").agg(
        F.max_by(F.struct(*cols), F.struct("processed_at", "run_id")).alias("row")
    )
    return latest.select("row.*")


def history_changes(history: DataFrame) -> DataFrame:
    """Per (item, load): change in score and members since the item's previous load.

    Exact repeats collapse in the per-(item, run) aggregate; when an item has
    several rows in one run, the latest load time wins.
    """
    per_load = history.groupBy("item_id", "run_id").agg(
        F.max(F.struct("processed_at", "score", "members")).alias("r")
    ).select("item_id", "run_id", "r.processed_at", "r.score", "r.members")
    w = Window.partitionBy("item_id").orderBy("processed_at", "run_id")
    return (
        per_load.withColumn("prev_run_id", F.lag("run_id").over(w))
        .withColumn("prev_score", F.lag("score").over(w))
        .withColumn("prev_members", F.lag("members").over(w))
        .withColumn("score_delta", F.col("score") - F.col("prev_score"))
        .withColumn("members_delta", F.col("members") - F.col("prev_members"))
    )


def _plain_number(c: Column) -> Column:
    text = c.cast("decimal(38,12)").cast("string")
    return F.regexp_replace(F.regexp_replace(text, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")


def profile_table(df: DataFrame) -> DataFrame:
    """Per column: rows, NULLs, NULL share and value range as text.

    One aggregate scans the table once for every column; arrays have no range,
    NaN is left out of a range, times print as ``yyyy-MM-dd HH:mm:ss[.ffffff]``.
    """
    aggs = [F.count("*").alias("__rows")]
    specs = []
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        t = f.dataType.typeName()
        aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
        if t == "array" or t in ("map", "struct"):
            lo = hi = F.lit(None).cast("string")
        elif t in ("double", "float"):
            v = F.when(~F.isnan(c), c)
            lo, hi = _plain_number(F.min(v)), _plain_number(F.max(v))
        elif t in ("timestamp", "timestamp_ntz", "date"):
            lo, hi = F.min(c).cast("string"), F.max(c).cast("string")
        else:
            lo, hi = F.min(c).cast("string"), F.max(c).cast("string")
        aggs += [lo.alias(f"lo{i}"), hi.alias(f"hi{i}")]
        specs.append((f.name, i))
    row = df.agg(*aggs)
    profile = F.array(
        *[
            F.struct(
                F.lit(name).alias("column_name"),
                F.col("__rows").alias("row_count"),
                F.col(f"n{i}").alias("null_count"),
                F.try_divide(F.col(f"n{i}") * F.lit(100.0), F.col("__rows")).alias("null_percent"),
                F.col(f"lo{i}").alias("min_value"),
                F.col(f"hi{i}").alias("max_value"),
            )
            for name, i in specs
        ]
    )
    return row.select(F.inline(profile))


def rank_movement(history: DataFrame) -> DataFrame:
    """Per item and load, the change of its rank since the item's previous load.

    Copies of a load's row collapse to the latest ``processed_at``, then the
    smallest rank. A climb is negative; the first load has no previous rank.
    """
    loads = history.groupBy("item_id", "run_id").agg(
        F.max(F.struct("processed_at", (-F.col("rank")).alias("down"))).alias("r")
    ).select("item_id", "run_id", "r.processed_at", (-F.col("r.down")).alias("rank"))
    order = Window.partitionBy("item_id").orderBy("processed_at", "run_id")
    loads = loads.withColumns({f"prev_{c}": F.lag(c).over(order) for c in ("run_id", "rank")})
    return loads.withColumn("rank_delta", F.col("rank") - F.col("prev_rank"))


def genre_season_share(catalog: DataFrame) -> DataFrame:
    """Each genre's share of the scored items of a release year and season."""
    scored = catalog.where("year is not null and season is not null and score > 0 and not isnan(score)")
    sizes = scored.groupBy("year", "season").agg(F.count("*").alias("season_items"))
    genres = scored.select("year", "season", F.explode(F.array_distinct("genres")).alias("genre")).where("genre is not null")
    counts = genres.groupBy("year", "season", "genre").agg(F.count("*").alias("item_count"))
    return counts.join(sizes, ["year", "season"]).withColumn("share", F.col("item_count") / F.col("season_items"))


def item_versions(loads: DataFrame, values: tuple[str, ...] = ("title", "genres", "status", "episodes")) -> DataFrame:
    """Periods during which an item's ``values`` stayed the same, numbered from 1 per item.

    Rows of equal item and run are one load. The last period is open
    (``valid_to`` NULL); earlier values that return start a new period.
    """
    state = F.struct(*values)
    rows = loads.groupBy("item_id", "run_id").agg(F.max(F.struct("processed_at", state.alias("state"))).alias("load"))
    rows = rows.select("item_id", "run_id", "load.*")
    order = Window.partitionBy("item_id").orderBy("processed_at", "run_id")
    rows = rows.withColumn("starts", (~F.col("state").eqNullSafe(F.lag("state").over(order))).cast("int"))
    rows = rows.withColumn("version", F.sum("starts").over(order).cast("int"))
    versions = rows.groupBy("item_id", "version").agg(
        F.min("processed_at").alias("valid_from"), F.first("state").alias("state"), F.count("*").alias("loads")
    )
    until = F.lead("valid_from").over(Window.partitionBy("item_id").orderBy("version"))
    return versions.select("item_id", "version", "valid_from", until.alias("valid_to"), "state.*", "loads")


def load_changes(batches: DataFrame, columns: list[str]) -> DataFrame:
    """What is new or differs in each run, against the item's latest earlier run.

    ``batches`` holds one row per (run_id, item_id) and the run's start as
    ``as_of``. Items that did not change have no row; an item that a run lacks
    is not gone.
    """
    order = Window.partitionBy("item_id").orderBy("as_of", "run_id")
    rows = batches.select("run_id", "item_id", "as_of", F.struct(*columns).alias("now"))
    rows = rows.withColumns({"before": F.lag("now").over(order), "prev_run_id": F.lag("run_id").over(order)})
    differs = [F.when(~F.col(f"now.{c}").eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in sorted(columns)]
    is_new = F.col("prev_run_id").isNull()
    changed = F.when(is_new, F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*differs)))
    rows = rows.select(
        "run_id", "item_id", F.when(is_new, "new").otherwise("changed").alias("change"), "prev_run_id",
        changed.alias("changed_columns"),
    )
    return rows.where((F.col("change") == "new") | (F.size("changed_columns") > 0))


RANKING_COLUMNS = ["item_id", "year", "season", "score", "members", "season_rank"]


#: A task follows a season over so many loads that these times its items stay about below this.
PLACES_TOGETHER = 4_000_000

_MOVES = "load int, item_id bigint, prev_year bigint, prev_season string, prev_rank int, year bigint, season string, season_rank int"


def season_stays(ranking: DataFrame, loads: DataFrame) -> DataFrame:
    """Which rankable state each item has from load ``since`` until before load ``until`` (NULL: to the end).

    ``loads`` are numbered from 1 in ``load``; each replaces the items it holds
    in full. ``ranking`` is what was ranked before them, as load 0.
    """
    state = ["item_id", "year", "season", "score", "members"]
    rows = ranking.select(*state, F.lit(0).alias("since")).unionByName(loads.select(*state, F.col("load").alias("since")))
    until = F.lead("since").over(Window.partitionBy("item_id").orderBy("since"))
    return rankable(rows.withColumn("until", until))


def _moves_of_season(key: tuple[pa.Scalar, ...], stays: pa.Table) -> pa.Table:
    """The changed places of one season in one span of loads."""
    year, season, first, last = key[0], key[1], stays["first"][0].as_py(), stays["last"][0].as_py()
    score, members = stays["score"].to_numpy(), stays["members"].fill_null(0).to_numpy()
    # The last key counts most; ~x orders integers downwards.
    order = np.lexsort((stays["item_id"].to_numpy(), ~members, stays["members"].is_null().to_numpy(), -score, ~np.isnan(score)))
    since, until = stays["since"].to_numpy()[order], stays["until"].fill_null(last + 1).to_numpy()[order]
    items, item = np.unique(stays["item_id"].to_numpy()[order], return_inverse=True)

    def ranks(load: int) -> np.ndarray:
        there = item[(since <= load) & (load < until)]
        found = np.zeros(len(items), np.int32)
        found[there] = np.arange(1, len(there) + 1)
        return found

    before, moves = ranks(first - 1), []
    changes = np.unique(np.concatenate([since, until]))
    for load in changes[(changes >= first) & (changes <= last)]:
        now = ranks(load)
        moved = np.flatnonzero(now != before)
        moves.append((np.full(len(moved), load, np.int32), items[moved], before[moved], now[moved]))
        before = now
    load, moved, old, new = (np.concatenate(x) for x in zip(*moves)) if moves else (np.zeros(0, np.int64),) * 4

    def placed(rank: np.ndarray) -> list[pa.Array]:
        there = pa.array(rank > 0)
        return [pc.if_else(there, x, pa.scalar(None, x.type)) for x in (year, season, pa.array(rank, pa.int32()))]

    names = [field.split()[0] for field in _MOVES.split(", ")]
    return pa.table([pa.array(load, pa.int32()), pa.array(moved, pa.int64()), *placed(old), *placed(new)], names)


def season_moves(stays: DataFrame, last: int, together: int = PLACES_TOGETHER) -> DataFrame:
    """Per load and season, the items whose place in that season differs from the one before the load.

    An item that changes its season has two rows: one leaves the old place, one
    enters the new (see ``whole_moves``). All loads up to ``last`` are followed at
    once. Each season is dealt out by spans of loads; a span gets the items that
    the season has in it.
    """
    spans = stays.groupBy("year", "season").agg(F.greatest(F.lit(1), F.least(F.lit(last), F.lit(together) / F.count("*"))).cast("int").alias("span"))

    def part(load: Column) -> Column:
        return F.floor((load - 1) / F.col("span")).cast("int")

    parts = F.sequence(part(F.greatest("since", F.lit(1))), part(F.least(F.coalesce("until", F.lit(last)), F.lit(last))))
    rows = stays.join(F.broadcast(spans), ["year", "season"]).withColumn("part", F.explode(parts)).withColumns({
        "first": F.col("part") * F.col("span") + 1, "last": F.least(F.lit(last), (F.col("part") + 1) * F.col("span")),
    })
    # Few rows can make many moves, so the number of tasks must not follow the rows' size.
    tasks = int(stays.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.drop("span").repartition(tasks, "year", "season", "part")
    return rows.groupBy("year", "season", "part").applyInArrow(_moves_of_season, _MOVES)


def whole_moves(moves: DataFrame, *load: str) -> DataFrame:
    """Unite the two rows of items that changed their season in the same ``load``."""
    places = ["prev_year", "prev_season", "prev_rank", "year", "season", "season_rank"]
    return moves.groupBy(*load, "item_id").agg(*(F.max(c).alias(c) for c in places))


def count_imports(catalog: DataFrame, batches: DataFrame, columns: list[str]) -> DataFrame:
    """(run_id, added, changed, unchanged): what importing the runs one after another does to the catalog.

    ``batches`` holds one row per (run_id, item_id) and the run's start as
    ``as_of``. An item is compared with what the run before it left, or with
    the catalog; so all runs are judged in one pass.
    """
    state = F.struct(*columns).alias("now")
    stored = catalog.select("item_id", F.lit(None).cast("timestamp").alias("as_of"), F.lit(None).cast("string").alias("run_id"), state)
    order = Window.partitionBy("item_id").orderBy("as_of", "run_id")
    rows = stored.unionByName(batches.select("item_id", "as_of", "run_id", state)).withColumns({
        "before": F.lag("now").over(order), "known": F.row_number().over(order) > 1,
    })
    same = F.col("now").eqNullSafe(F.col("before"))
    return rows.where("run_id is not null").groupBy("run_id").agg(
        F.count_if(~F.col("known")).alias("added"), F.count_if(F.col("known") & ~same).alias("changed"),
        F.count_if(F.col("known") & same).alias("unchanged"),
    )
