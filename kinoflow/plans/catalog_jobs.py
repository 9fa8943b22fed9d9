"""Catalog analytics jobs over ``catalog_current``, ``catalog_history`` and ``titles``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kinoflow.operators import catalog as cat
from kinoflow.sources import read_table

# Genres shown on the catalog's genre panel.
GENRE_PANEL = ["Action", "Drama", "Comedy", "Romance", "Fantasy", "Sci-Fi"]


def season_rank(spark: SparkSession, base: str) -> DataFrame:
    """Every scored catalog item numbered within its release year and season."""
    ranked = cat.season_rank(read_table(spark, base, "catalog_current"))
    return ranked.select(
        "year", "season", "item_id", "title", "title_english", "score", "members", "popularity",
        "rank", "genres", "studios", "status", "episodes", "season_rank",
    )


def season_rank_history(spark: SparkSession, base: str) -> DataFrame:
    """The season ranking over the history, one row per item and load."""
    ranked = cat.season_rank_of_loads(read_table(spark, base, "catalog_history"))
    return ranked.select("year", "season", "item_id", "run_id", "title", "score", "members", "season_rank")


def item_versions(spark: SparkSession, base: str) -> DataFrame:
    """From when to when each item had its title, genres, status and episodes."""
    return cat.item_versions(read_table(spark, base, "ranked_loads"))


def season_top(spark: SparkSession, base: str, year: int = 2025, season: str = "spring", k: int = 10) -> DataFrame:
    """The ten best-ranked items of one season."""
    top = cat.season_top(read_table(spark, base, "catalog_current"), year, season, k)
    return top.select("season_rank", "item_id", "title", "score", "members")


def top_by_score(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ten highest-scored catalog items."""
    top = cat.top_by_score(read_table(spark, base, "catalog_current"), k)
    return top.select(
        "position", "item_id", "title", "title_english", "score", "members", "year", "season",
        "genres", "studios",
    )


def genre_stats(spark: SparkSession, base: str) -> DataFrame:
    """Scored items per genre with their mean score."""
    return cat.genre_stats(read_table(spark, base, "catalog_current"))


def popular_genres(spark: SparkSession, base: str, min_score: float = 7.0) -> DataFrame:
    """Genres of well-scored items."""
    return cat.popular_genres(read_table(spark, base, "catalog_current"), min_score)


def genre_trends(spark: SparkSession, base: str) -> DataFrame:
    """Item count and mean score per release year and genre."""
    return cat.genre_trends(read_table(spark, base, "catalog_current"))


def season_trends(spark: SparkSession, base: str) -> DataFrame:
    """Item count, mean score and mean members per release year and season."""
    return cat.season_trends(read_table(spark, base, "catalog_current"))


def recent_season_trends(spark: SparkSession, base: str, since: int = 2020) -> DataFrame:
    """Per season for recent years, the no-season group kept."""
    return cat.recent_season_trends(read_table(spark, base, "catalog_current"), since)


def monthly_load_trend(spark: SparkSession, base: str, since: str = "2026-01-01 00:00:00") -> DataFrame:
    """Mean score and row count per month of load time in the history."""
    return cat.monthly_load_trend(read_table(spark, base, "catalog_history"), since)


def genre_panel_counts(spark: SparkSession, base: str) -> DataFrame:
    """Titles holding each genre of the fixed panel, zeros kept."""
    return cat.genre_panel_counts(read_table(spark, base, "titles"), GENRE_PANEL)


def history_score_changes(spark: SparkSession, base: str) -> DataFrame:
    """Per item and load, the change in score and members since the previous load."""
    out = cat.history_changes(read_table(spark, base, "catalog_history"))
    return out.select(
        "item_id", "run_id", "processed_at", "prev_run_id", "score", "prev_score", "score_delta",
        "members", "members_delta",
    )


def item_rank_movement(spark: SparkSession, base: str) -> DataFrame:
    """How far each item climbed or fell between its loads, over the whole history."""
    history = [
        read_table(spark, base, name).select("item_id", "run_id", "processed_at", "rank")
        for name in ("catalog_history", "ranked_loads")
    ]
    return cat.rank_movement(history[0].unionByName(history[1])).select(
        "item_id", "run_id", "processed_at", "rank", "prev_run_id", "prev_rank", "rank_delta"
    )


def genre_season_share(spark: SparkSession, base: str) -> DataFrame:
    """Which genres make up each season."""
    return cat.genre_season_share(read_table(spark, base, "catalog_current")).select(
        "year", "season", "genre", "item_count", "season_items", "share"
    )


def rebuild_catalog_from_history(spark: SparkSession, base: str) -> DataFrame:
    """The latest history row of every item, as a recovered current catalog."""
    return cat.latest_per_item(read_table(spark, base, "catalog_history")).select(*cat.CATALOG_COLUMNS)


def profile_table(spark: SparkSession, base: str) -> DataFrame:
    """Row count, NULLs and value range of every catalog column."""
    return cat.profile_table(read_table(spark, base, "catalog_current"))


# Reference SQL (DuckDB dialect, tables registered as views under their names)
# stating what each catalog job returns.

SEASON_RANK_SQL = """
SELECT year, season, item_id, title, title_english, score, members, popularity, rank,
       genres, studios, status, episodes,
       CAST(row_number() OVER (PARTITION BY year, season
            ORDER BY score DESC, members DESC NULLS LAST, item_id) AS INTEGER) AS season_rank
FROM catalog_current
WHERE year IS NOT NULL AND season IS NOT NULL AND score > 0
"""

SEASON_RANK_HISTORY_SQL = """
SELECT year, season, item_id, run_id, title, score, members,
       CAST(row_number() OVER (PARTITION BY year, season
            ORDER BY score DESC, members DESC NULLS LAST, item_id, run_id) AS INTEGER) AS season_rank
FROM catalog_history
WHERE year IS NOT NULL AND season IS NOT NULL AND score > 0
"""

SEASON_TOP_SQL = """
SELECT season_rank, item_id, title, score, members FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY year, season
            ORDER BY score DESC, members DESC NULLS LAST, item_id) AS INTEGER) AS season_rank
  FROM catalog_current
  WHERE year IS NOT NULL AND season IS NOT NULL AND score > 0) t
WHERE year = 2025 AND season = 'spring' AND season_rank <= 10
"""

TOP_BY_SCORE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY score DESC, members DESC NULLS LAST, item_id) AS INTEGER) AS position,
       item_id, title, title_english, score, members, year, season, genres, studios
FROM catalog_current
WHERE score IS NOT NULL AND NOT isnan(score)
ORDER BY score DESC, members DESC NULLS LAST, item_id
LIMIT 10
"""

GENRE_STATS_SQL = """
SELECT genre, count(*) AS item_count, avg(score) AS avg_score
FROM (SELECT unnest(genres) AS genre, score FROM catalog_current WHERE score IS NOT NULL) t
WHERE genre IS NOT NULL
GROUP BY genre
"""

POPULAR_GENRES_SQL = """
SELECT genre, count(*) AS item_count, avg(score) AS avg_score, max(members) AS max_members
FROM (SELECT unnest(genres) AS genre, score, members FROM catalog_current WHERE score >= 7.0) t
WHERE genre IS NOT NULL
GROUP BY genre
"""

GENRE_TRENDS_SQL = """
SELECT year, genre, count(*) AS item_count, avg(score) AS avg_score
FROM (SELECT year, unnest(genres) AS genre, score FROM catalog_current) t
GROUP BY year, genre
"""

SEASON_TRENDS_SQL = """
SELECT year, season, count(*) AS item_count, avg(score) AS avg_score, avg(members) AS avg_members
FROM catalog_current
WHERE year IS NOT NULL AND season IS NOT NULL
GROUP BY year, season
"""

RECENT_SEASON_TRENDS_SQL = """
SELECT year, season, count(*) AS item_count, avg(score) AS avg_score
FROM catalog_current
WHERE year >= 2020
GROUP BY year, season
"""

MONTHLY_LOAD_TREND_SQL = """
SELECT CAST(date_trunc('month', processed_at) AS DATE) AS month, avg(score) AS avg_score,
       count(*) AS item_count
FROM catalog_history
WHERE processed_at >= TIMESTAMP '2026-01-01 00:00:00'
GROUP BY 1
"""

GENRE_PANEL_COUNTS_SQL = """
SELECT p.genre, count(t.item_id) AS item_count
FROM (VALUES ('Action'), ('Drama'), ('Comedy'), ('Romance'), ('Fantasy'), ('Sci-Fi')) p(genre)
LEFT JOIN titles t ON list_contains(t.genres, p.genre)
GROUP BY p.genre
"""

HISTORY_SCORE_CHANGES_SQL = """
WITH per_load AS (
  SELECT item_id, run_id, arg_max(processed_at, processed_at) AS processed_at,
         arg_max(score, processed_at) AS score, arg_max(members, processed_at) AS members
  FROM (SELECT DISTINCT item_id, run_id, processed_at, score, members FROM catalog_history) d
  GROUP BY item_id, run_id
)
SELECT item_id, run_id, processed_at,
       lag(run_id) OVER w AS prev_run_id, score,
       lag(score) OVER w AS prev_score, score - lag(score) OVER w AS score_delta,
       members, members - lag(members) OVER w AS members_delta
FROM per_load
WINDOW w AS (PARTITION BY item_id ORDER BY processed_at, run_id)
"""

REBUILD_CATALOG_FROM_HISTORY_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY processed_at DESC, run_id DESC) AS rn
  FROM catalog_history) t
WHERE rn = 1
"""

ITEM_RANK_MOVEMENT_SQL = """
WITH one AS (
    SELECT item_id, run_id, processed_at, rank FROM
        (SELECT item_id, run_id, processed_at, rank FROM catalog_history
         UNION ALL SELECT item_id, run_id, processed_at, rank FROM ranked_loads)
    QUALIFY row_number() OVER (PARTITION BY item_id, run_id ORDER BY processed_at DESC, rank ASC NULLS LAST) = 1)
SELECT item_id, run_id, processed_at, rank, lag(run_id) OVER w AS prev_run_id, lag(rank) OVER w AS prev_rank,
       rank - lag(rank) OVER w AS rank_delta
FROM one WINDOW w AS (PARTITION BY item_id ORDER BY processed_at, run_id)
"""

GENRE_SEASON_SHARE_SQL = """
WITH scored AS (
    SELECT * FROM catalog_current WHERE year IS NOT NULL AND season IS NOT NULL AND score > 0 AND NOT isnan(score)),
sizes AS (SELECT year, season, count(*) AS season_items FROM scored GROUP BY ALL),
listed AS (SELECT DISTINCT item_id, year, season, unnest(genres) AS genre FROM scored)
SELECT year, season, genre, count(*) AS item_count, any_value(season_items) AS season_items,
       count(*) / any_value(season_items) AS share
FROM listed JOIN sizes USING (year, season) WHERE genre IS NOT NULL GROUP BY year, season, genre
"""

ITEM_VERSIONS_SQL = """
WITH loads AS (
  SELECT DISTINCT ON (item_id, run_id) item_id, run_id, processed_at, title, genres, status, episodes FROM ranked_loads),
marked AS (
  SELECT *, row_number() OVER w = 1 OR title IS DISTINCT FROM lag(title) OVER w OR genres IS DISTINCT FROM lag(genres) OVER w
         OR status IS DISTINCT FROM lag(status) OVER w OR episodes IS DISTINCT FROM lag(episodes) OVER w AS starts
  FROM loads WINDOW w AS (PARTITION BY item_id ORDER BY processed_at, run_id)),
numbered AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY item_id ORDER BY processed_at, run_id) AS version FROM marked),
versions AS (
  SELECT item_id, version, min(processed_at) AS valid_from, any_value(title) AS title, any_value(genres) AS genres,
         any_value(status) AS status, any_value(episodes) AS episodes, count(*) AS loads
  FROM numbered GROUP BY item_id, version)
SELECT item_id, version, valid_from, lead(valid_from) OVER (PARTITION BY item_id ORDER BY version) AS valid_to,
       title, genres, status, episodes, loads
FROM versions
"""
