"""Viewing-statistics jobs over ``list_entries``, ``titles``, ``accounts`` and ``client_actions``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinoflow.operators import user_stats as us
from kinoflow.sources import read_table

REPORT_AS_OF = dt.date(2026, 6, 30)


def _entries(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "list_entries")


def _enriched(spark: SparkSession, base: str) -> DataFrame:
    return us.enrich_entries(_entries(spark, base), read_table(spark, base, "titles"))


def _accounts(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "accounts")


def enrich_entries(spark: SparkSession, base: str) -> DataFrame:
    """Every watch-list entry with its item's attributes."""
    return _enriched(spark, base).select(
        "entry_id", "user_id", "item_id", "list_status", "personal_rating", "episodes_watched",
        "updated_at", "title", "genres", "studios", "episodes", "score", "year",
    )


def status_counts(spark: SparkSession, base: str) -> DataFrame:
    """List size and count per list status for every user."""
    return us.status_counts(_entries(spark, base), _accounts(spark, base))


def watch_time(spark: SparkSession, base: str) -> DataFrame:
    """Episodes watched and estimated watch time per user."""
    return us.watch_time(_enriched(spark, base), _accounts(spark, base))


def rating_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Personal ratings per user in five buckets."""
    return us.rating_histogram(_entries(spark, base), _accounts(spark, base))


def average_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Mean community score and mean personal rating per user."""
    return us.average_ratings(_enriched(spark, base), _accounts(spark, base))


def completion_rates(spark: SparkSession, base: str) -> DataFrame:
    """Completed and dropped shares per user."""
    return us.completion_rates(_entries(spark, base), _accounts(spark, base))


def monthly_activity(spark: SparkSession, base: str, as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """Entries updated per month over the last twelve months, for every user."""
    return us.monthly_activity(_entries(spark, base), _accounts(spark, base), as_of)


def dashboard_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Dashboard variants per user."""
    return us.dashboard_metrics(_enriched(spark, base), _accounts(spark, base))


def active_genre_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per user, genre counts over items being watched, completed or planned."""
    return us.active_genre_counts(_enriched(spark, base)).select("user_id", "genre", "count")


def engagement_tiers(spark: SparkSession, base: str) -> DataFrame:
    """Per user, a mood tier from the number of items being watched."""
    return us.engagement_tiers(_entries(spark, base), _accounts(spark, base))


def taste_profiles(spark: SparkSession, base: str) -> DataFrame:
    """One text profile per user with entries."""
    return us.taste_profiles(_enriched(spark, base))


def top_genres(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Each user's ten most frequent genres."""
    return us.top_genres(_enriched(spark, base), k).select("user_id", "rank", "genre", "count")


def top_studios(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """Each user's five most frequent studios."""
    return us.top_studios(_enriched(spark, base), k).select("user_id", "rank", "studio", "count")


def year_distribution(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Entry counts for the ten latest release years on each list."""
    return us.year_distribution(_enriched(spark, base), k).select("user_id", "year", "count")


def list_page(spark: SparkSession, base: str) -> DataFrame:
    """Page one of every user's list with totals and page count."""
    return us.list_page(_enriched(spark, base), None, 1, 20).select(
        "user_id", F.col("position").cast("int").alias("position"), "item_id", "list_status",
        "updated_at", "title", "total", "total_pages",
    )


def user_stats_report(spark: SparkSession, base: str, as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """The nested viewing-statistics report for every user."""
    return us.user_stats_report(
        _entries(spark, base), read_table(spark, base, "titles"), _accounts(spark, base), as_of
    )


def annotate_membership(spark: SparkSession, base: str) -> DataFrame:
    """For each viewed (user, item) pair, whether it is on the user's list."""
    actions = read_table(spark, base, "client_actions")
    pairs = actions.where((F.col("action") == "view") & F.col("item_id").isNotNull()).select(
        "user_id", "item_id"
    ).distinct()
    return us.annotate_membership(pairs, _entries(spark, base))


def recent_searches(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """Each user's five most recent distinct search texts."""
    out = us.recent_searches(read_table(spark, base, "client_actions"), k)
    return out.select("user_id", F.col("rank").cast("int").alias("rank"), "query_text", "last_ts")


# Reference SQL (DuckDB) stating what the jobs return.

ENRICH_ENTRIES_SQL = """
SELECT e.entry_id, e.user_id, e.item_id, e.list_status, e.personal_rating, e.episodes_watched,
       e.updated_at, t.title, t.genres, t.studios, t.episodes, t.score, t.year
FROM list_entries e JOIN titles t USING (item_id)
"""

STATUS_COUNTS_SQL = """
SELECT a.user_id, count(e.user_id) AS total,
       count(*) FILTER (WHERE list_status = 'COMPLETED') AS completed,
       count(*) FILTER (WHERE list_status = 'WATCHING') AS watching,
       count(*) FILTER (WHERE list_status = 'PLAN_TO_WATCH') AS plan_to_watch,
       count(*) FILTER (WHERE list_status = 'DROPPED') AS dropped,
       count(*) FILTER (WHERE list_status = 'ON_HOLD') AS on_hold
FROM accounts a LEFT JOIN list_entries e USING (user_id)
GROUP BY a.user_id
"""

WATCH_TIME_SQL = """
WITH per AS (
  SELECT e.user_id, sum(CASE WHEN list_status = 'COMPLETED' THEN coalesce(t.episodes, 0)
                             WHEN list_status = 'WATCHING' THEN coalesce(e.episodes_watched, 0)
                             ELSE 0 END) AS eps
  FROM list_entries e JOIN titles t USING (item_id) GROUP BY e.user_id)
SELECT a.user_id, coalesce(eps, 0) AS total_episodes, coalesce(eps, 0) * 24 AS watch_minutes,
       CAST(floor(coalesce(eps, 0) * 24 / 60.0 + 0.5) AS BIGINT) AS watch_hours,
       floor(floor(coalesce(eps, 0) * 24 / 60.0 + 0.5) / 24.0 * 10 + 0.5) / 10 AS watch_days
FROM accounts a LEFT JOIN per USING (user_id)
"""

RATING_HISTOGRAM_SQL = """
SELECT a.user_id,
  count(*) FILTER (WHERE personal_rating <> 0 AND personal_rating >= 9) AS excellent,
  count(*) FILTER (WHERE personal_rating <> 0 AND personal_rating >= 7 AND personal_rating < 9) AS great,
  count(*) FILTER (WHERE personal_rating <> 0 AND personal_rating >= 5 AND personal_rating < 7) AS good,
  count(*) FILTER (WHERE personal_rating <> 0 AND personal_rating < 5) AS poor,
  count(e.user_id) FILTER (WHERE personal_rating IS NULL OR personal_rating = 0) AS unrated
FROM accounts a LEFT JOIN list_entries e USING (user_id)
GROUP BY a.user_id
"""

AVERAGE_RATINGS_SQL = """
WITH per AS (
  SELECT e.user_id,
         sum(CAST(coalesce(t.score, 0) AS DECIMAL(30, 12))) AS s, count(*) AS n,
         sum(CAST(personal_rating AS DECIMAL(30, 12))) FILTER (WHERE personal_rating <> 0) AS rs,
         count(*) FILTER (WHERE personal_rating <> 0) AS rn
  FROM list_entries e JOIN titles t USING (item_id) GROUP BY e.user_id)
SELECT a.user_id,
       coalesce(CAST(floor(s / n * 10 + 0.5) / 10 AS DOUBLE), 0) AS average_score,
       CASE WHEN coalesce(rn, 0) = 0 THEN 0 ELSE CAST(floor(rs / rn * 10 + 0.5) / 10 AS DOUBLE) END AS personal_average
FROM accounts a LEFT JOIN per USING (user_id)
"""

COMPLETION_RATES_SQL = """
SELECT a.user_id,
  CASE WHEN count(e.user_id) = 0 THEN 0 ELSE CAST(floor(
    CAST(count(*) FILTER (WHERE list_status = 'COMPLETED') AS DOUBLE) / count(e.user_id) * 100 + 0.5) AS BIGINT) END AS completion_rate,
  CASE WHEN count(e.user_id) = 0 THEN 0 ELSE CAST(floor(
    CAST(count(*) FILTER (WHERE list_status = 'DROPPED') AS DOUBLE) / count(e.user_id) * 100 + 0.5) AS BIGINT) END AS drop_rate
FROM accounts a LEFT JOIN list_entries e USING (user_id)
GROUP BY a.user_id
"""

MONTHLY_ACTIVITY_SQL = """
WITH months AS (
  SELECT CAST(i AS INTEGER) AS month_index,
         CAST(DATE '2025-07-01' + to_months(CAST(i - 1 AS INTEGER)) AS DATE) AS month
  FROM range(1, 13) r(i)),
counts AS (
  SELECT user_id, CAST(date_trunc('month', updated_at) AS DATE) AS month, count(*) AS n
  FROM list_entries GROUP BY 1, 2)
SELECT a.user_id, m.month_index, m.month, strftime(m.month, '%b %Y') AS label, coalesce(c.n, 0) AS count
FROM accounts a, months m LEFT JOIN counts c ON c.user_id = a.user_id AND c.month = m.month
"""

DASHBOARD_METRICS_SQL = """
WITH per AS (
  SELECT e.user_id,
    sum(CASE WHEN list_status = 'COMPLETED' THEN coalesce(t.episodes, 0) ELSE 0 END) AS ce,
    count(*) FILTER (WHERE list_status = 'DROPPED') AS d,
    count(*) FILTER (WHERE list_status = 'COMPLETED') AS c,
    count(*) FILTER (WHERE list_status IN ('COMPLETED', 'DROPPED', 'WATCHING', 'PLAN_TO_WATCH')) AS den
  FROM list_entries e JOIN titles t USING (item_id) GROUP BY e.user_id)
SELECT a.user_id, coalesce(ce, 0) AS completed_episodes, coalesce(d, 0) AS dropped,
       CASE WHEN coalesce(den, 0) = 0 THEN 0 ELSE CAST(floor(CAST(c AS DOUBLE) / den * 100 + 0.5) AS BIGINT) END AS completion_rate
FROM accounts a LEFT JOIN per USING (user_id)
"""

ACTIVE_GENRE_COUNTS_SQL = """
SELECT user_id, genre, count(*) AS count
FROM (SELECT e.user_id, unnest(t.genres) AS genre
      FROM list_entries e JOIN titles t USING (item_id)
      WHERE list_status IN ('WATCHING', 'COMPLETED', 'PLAN_TO_WATCH')) x
WHERE genre IS NOT NULL
GROUP BY user_id, genre
"""

ENGAGEMENT_TIERS_SQL = """
SELECT a.user_id, count(*) FILTER (WHERE list_status = 'WATCHING') AS watching,
  CASE count(*) FILTER (WHERE list_status = 'WATCHING') WHEN 0 THEN 'bored' WHEN 1 THEN 'happy'
       WHEN 2 THEN 'excited' ELSE 'super-excited' END AS tier
FROM accounts a LEFT JOIN list_entries e USING (user_id)
GROUP BY a.user_id
"""

TOP_GENRES_SQL = """
SELECT user_id, CAST(rank AS INTEGER) AS rank, genre, count FROM (
  SELECT user_id, genre, count(*) AS count,
         row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, genre) AS rank
  FROM (SELECT e.user_id, unnest(t.genres) AS genre FROM list_entries e JOIN titles t USING (item_id)) x
  WHERE genre IS NOT NULL GROUP BY user_id, genre) r
WHERE rank <= 10
"""

TOP_STUDIOS_SQL = """
SELECT user_id, CAST(rank AS INTEGER) AS rank, studio, count FROM (
  SELECT user_id, studio, count(*) AS count,
         row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, studio) AS rank
  FROM (SELECT e.user_id, unnest(t.studios) AS studio FROM list_entries e JOIN titles t USING (item_id)) x
  WHERE studio IS NOT NULL GROUP BY user_id, studio) r
WHERE rank <= 5
"""

YEAR_DISTRIBUTION_SQL = """
SELECT user_id, year, count FROM (
  SELECT e.user_id, t.year, count(*) AS count,
         row_number() OVER (PARTITION BY e.user_id ORDER BY t.year DESC) AS rn
  FROM list_entries e JOIN titles t USING (item_id)
  WHERE t.year IS NOT NULL AND t.year <> 0
  GROUP BY e.user_id, t.year) r
WHERE rn <= 10
"""

LIST_PAGE_SQL = """
SELECT user_id, CAST(position AS INTEGER) AS position, item_id, list_status, updated_at, title, total,
       CAST(ceil(total / 20.0) AS BIGINT) AS total_pages
FROM (
  SELECT e.user_id, e.item_id, e.list_status, e.updated_at, t.title,
         row_number() OVER (PARTITION BY e.user_id ORDER BY e.updated_at DESC, e.item_id) AS position,
         count(*) OVER (PARTITION BY e.user_id) AS total
  FROM list_entries e JOIN titles t USING (item_id)) r
WHERE position BETWEEN 1 AND 20
"""

ANNOTATE_MEMBERSHIP_SQL = """
SELECT p.user_id, p.item_id, e.user_id IS NOT NULL AS in_list, e.list_status
FROM (SELECT DISTINCT user_id, item_id FROM client_actions WHERE action = 'view' AND item_id IS NOT NULL) p
LEFT JOIN list_entries e ON e.user_id = p.user_id AND e.item_id = p.item_id
"""

RECENT_SEARCHES_SQL = """
SELECT user_id, CAST(rank AS INTEGER) AS rank, query_text, last_ts FROM (
  SELECT user_id, query_text, last_ts,
         row_number() OVER (PARTITION BY user_id ORDER BY last_ts DESC, aid DESC) AS rank
  FROM (SELECT user_id, query_text, max(ts) AS last_ts, arg_max(action_id, (ts, action_id)) AS aid
        FROM client_actions
        WHERE action = 'search' AND query_text IS NOT NULL
          AND regexp_replace(query_text, '^\\s+|\\s+$', '', 'g') <> ''
        GROUP BY user_id, query_text) l) r
WHERE rank <= 5
"""

TASTE_PROFILES_SQL = """
SELECT e.user_id,
  string_agg(coalesce(t.title, '') || ' (' || array_to_string(t.genres, ',') || ') - Rating: ' ||
    CASE WHEN t.score IS NULL OR t.score = 0 THEN 'N/A'
         ELSE regexp_replace(CAST(t.score AS VARCHAR), '\\.0$', '') END,
    ', ' ORDER BY e.item_id) AS profile
FROM list_entries e JOIN titles t USING (item_id)
GROUP BY e.user_id
"""
