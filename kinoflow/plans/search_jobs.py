"""Catalog search jobs over ``catalog_current``, ``titles`` and ``accounts``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kinoflow.operators import search
from kinoflow.sources import read_table


def _catalog(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "catalog_current")


def _titles(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "titles")


def filter_all_genres(spark: SparkSession, base: str, terms: str = "act,Fi") -> DataFrame:
    """Titles where every requested genre term matches some genre."""
    return search.filter_all_genres(_titles(spark, base), terms).select("item_id", "genres")


def filter_year_range(spark: SparkSession, base: str, start: int = 2010, end: int = 2020) -> DataFrame:
    """Titles released within an inclusive year range."""
    return search.filter_year_range(_titles(spark, base), start, end).select("item_id", "year")


def filter_any_status(spark: SparkSession, base: str, terms: str = "airing,HIAT") -> DataFrame:
    """Titles whose status contains any requested term."""
    return search.filter_any_status(_titles(spark, base), terms).select("item_id", "status")


def filter_score_range(spark: SparkSession, base: str, low: float = 7.5, high: float = 9.0) -> DataFrame:
    """Titles scored within an inclusive range."""
    return search.filter_score_range(_titles(spark, base), low, high).select("item_id", "score")


def search_titles(spark: SparkSession, base: str, text: str = "ka", page: int = 1, limit: int = 25) -> DataFrame:
    """One page of a title search over the catalog."""
    out = search.search_titles(_catalog(spark, base), text, page, limit)
    return out.select("position", "item_id", "title", "title_english", "total_matches")


def ranked_page(spark: SparkSession, base: str, page: int = 3, limit: int = 25) -> DataFrame:
    """One page of the ranked catalog with a has-next flag."""
    out = search.ranked_page(_catalog(spark, base), page, limit)
    return out.select("position", "item_id", "title", "rank", "score", "has_next")


def faceted_search(spark: SparkSession, base: str) -> DataFrame:
    """A four-page batch of the ranked list filtered by genre, year, status and score."""
    out = search.faceted_search(
        _catalog(spark, base), genres="act,Fi", year_start=2015, year_end=2026, status="airing",
        score_low=6, score_high=10, page=1, limit=25, start_page=1,
    )
    return out.select("position", "item_id", "title", "rank", "next_cursor", "has_next", "match_count")


def recent_with_backfill(spark: SparkSession, base: str, current_year: int = 2026) -> DataFrame:
    """The trending shelf: recent top items, topped up with older ones when too few."""
    out = search.recent_with_backfill(_catalog(spark, base), current_year, years=5, minimum=15, k=20, pool=20)
    return out.select("position", "item_id", "year", "tier")


def sample_ranked(spark: SparkSession, base: str, seed: int = 42, pool: int = 200) -> DataFrame:
    """One pseudo-random item of the 200 best-ranked for every user."""
    return search.sample_ranked(_catalog(spark, base), read_table(spark, base, "accounts"), seed, pool)


def search_demand(spark: SparkSession, base: str) -> DataFrame:
    """What users search for and how many catalog titles each text finds, to show gaps."""
    return search.search_demand(read_table(spark, base, "client_actions"), _catalog(spark, base))


# Reference SQL (DuckDB).

FILTER_ALL_GENRES_SQL = """
SELECT item_id, genres FROM titles
WHERE len(list_filter(genres, lambda g: contains(lower(g), 'act'))) > 0
  AND len(list_filter(genres, lambda g: contains(lower(g), 'fi'))) > 0
"""

FILTER_YEAR_RANGE_SQL = """
SELECT item_id, year FROM titles WHERE year IS NOT NULL AND year <> 0 AND year BETWEEN 2010 AND 2020
"""

FILTER_ANY_STATUS_SQL = """
SELECT item_id, status FROM titles
WHERE contains(lower(status), 'airing') OR contains(lower(status), 'hiat')
"""

FILTER_SCORE_RANGE_SQL = """
SELECT item_id, score FROM titles
WHERE score IS NOT NULL AND score <> 0 AND NOT isnan(score) AND score BETWEEN 7.5 AND 9.0
"""

SEARCH_TITLES_SQL = """
WITH hits AS (
  SELECT item_id, title, title_english FROM catalog_current
  WHERE contains(lower(title), 'ka') OR contains(lower(title_english), 'ka')),
numbered AS (
  SELECT *, CAST(row_number() OVER (ORDER BY item_id) AS INTEGER) AS position,
         count(*) OVER () AS total_matches FROM hits)
SELECT position, item_id, title, title_english, total_matches FROM numbered WHERE position <= 25
"""

RANKED_PAGE_SQL = """
WITH numbered AS (
  SELECT item_id, title, rank, score,
         CAST(row_number() OVER (ORDER BY rank ASC NULLS LAST, item_id) AS INTEGER) AS position,
         count(*) OVER () AS n
  FROM catalog_current)
SELECT position, item_id, title, rank, score, n > 75 AS has_next
FROM numbered WHERE position BETWEEN 51 AND 75
"""

RECENT_WITH_BACKFILL_SQL = """
WITH pool AS (
  SELECT item_id, year, row_number() OVER (ORDER BY rank ASC NULLS LAST, item_id) AS p
  FROM catalog_current QUALIFY p <= 20),
tagged AS (
  SELECT *, coalesce(year <> 0 AND year >= 2021, false) AS recent FROM pool),
n AS (SELECT count(*) FILTER (WHERE recent) AS n FROM tagged),
kept AS (SELECT t.* FROM tagged t, n WHERE t.recent OR n.n < 15)
SELECT CAST(row_number() OVER (ORDER BY recent DESC, p) AS INTEGER) AS position, item_id, year,
       CASE WHEN recent THEN 'recent' ELSE 'backfill' END AS tier
FROM kept
QUALIFY position <= 20
"""

FACETED_SEARCH_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (ORDER BY rank ASC NULLS LAST, item_id) AS p, count(*) OVER () AS n
  FROM catalog_current),
batch AS (SELECT * FROM ranked WHERE p BETWEEN 1 AND 100),
matched AS (
  SELECT * FROM batch
  WHERE len(list_filter(genres, lambda g: contains(lower(g), 'act'))) > 0
    AND len(list_filter(genres, lambda g: contains(lower(g), 'fi'))) > 0
    AND year IS NOT NULL AND year <> 0 AND year BETWEEN 2015 AND 2026
    AND contains(lower(status), 'airing')
    AND score IS NOT NULL AND score <> 0 AND NOT isnan(score) AND score BETWEEN 6 AND 10),
result AS (
  SELECT *, CAST(row_number() OVER (ORDER BY p) AS INTEGER) AS position FROM matched QUALIFY position <= 25)
SELECT position, item_id, title, rank, 5 AS next_cursor,
       (max(n) OVER () > 100) OR (count(*) OVER () >= 25) AS has_next,
       (SELECT count(*) FROM matched) AS match_count
FROM result
"""

SEARCH_DEMAND_SQL = """
WITH asked AS (
  SELECT lower(trim(query_text, E' \\t\\n\\r\u00a0\u3000')) AS search_text, count(*) AS searches,
         count(DISTINCT user_id) AS users, max(ts) AS last_ts
  FROM client_actions WHERE action = 'search' AND query_text IS NOT NULL GROUP BY 1)
SELECT search_text, searches, users, last_ts,
       (SELECT count(*) FROM catalog_current c
        WHERE contains(lower(c.title), search_text) OR contains(lower(c.title_english), search_text)) AS matches
FROM asked WHERE search_text <> ''
"""
