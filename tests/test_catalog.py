import pytest

from kinoflow.operators import catalog as cat
from kinoflow.plans import account_jobs, etl_jobs, search_jobs
from kinoflow.plans import catalog_jobs as jobs
from tests.compare import assert_same

CASES = [
    ("season_rank", jobs.season_rank, jobs.SEASON_RANK_SQL),
    ("season_rank_history", jobs.season_rank_history, jobs.SEASON_RANK_HISTORY_SQL),
    ("item_versions", jobs.item_versions, jobs.ITEM_VERSIONS_SQL),
    ("signup_retention", account_jobs.signup_retention, account_jobs.SIGNUP_RETENTION_SQL),
    ("search_demand", search_jobs.search_demand, search_jobs.SEARCH_DEMAND_SQL),
    ("season_top", jobs.season_top, jobs.SEASON_TOP_SQL),
    ("top_by_score", jobs.top_by_score, jobs.TOP_BY_SCORE_SQL),
    ("genre_stats", jobs.genre_stats, jobs.GENRE_STATS_SQL),
    ("popular_genres", jobs.popular_genres, jobs.POPULAR_GENRES_SQL),
    ("genre_trends", jobs.genre_trends, jobs.GENRE_TRENDS_SQL),
    ("season_trends", jobs.season_trends, jobs.SEASON_TRENDS_SQL),
    ("recent_season_trends", jobs.recent_season_trends, jobs.RECENT_SEASON_TRENDS_SQL),
    ("monthly_load_trend", jobs.monthly_load_trend, jobs.MONTHLY_LOAD_TREND_SQL),
    ("genre_panel_counts", jobs.genre_panel_counts, jobs.GENRE_PANEL_COUNTS_SQL),
    ("history_score_changes", jobs.history_score_changes, jobs.HISTORY_SCORE_CHANGES_SQL),
    ("item_rank_movement", jobs.item_rank_movement, jobs.ITEM_RANK_MOVEMENT_SQL),
    ("genre_season_share", jobs.genre_season_share, jobs.GENRE_SEASON_SHARE_SQL),
    ("rebuild_catalog_from_history", jobs.rebuild_catalog_from_history, jobs.REBUILD_CATALOG_FROM_HISTORY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf, duck, name, job, sql):
    df = job(spark, sf)
    rel = duck.sql(sql)
    assert_same(df, rel.fetchall(), columns=rel.columns)


def test_season_rank_dense_per_season(spark, sf):
    from pyspark.sql import functions as F

    df = jobs.season_rank(spark, sf)
    bad = df.groupBy("year", "season").agg(
        F.max("season_rank").alias("m"), F.count("*").alias("n")
    ).where("m != n")
    assert bad.count() == 0


def test_profile_has_every_column(spark, sf):
    df = jobs.profile_table(spark, sf)
    rows = {r.column_name: r for r in df.collect()}
    assert len(rows) == 21
    assert rows["genres"].min_value is None and rows["genres"].null_count == 0
    assert rows["item_id"].null_count == 0


def test_changes_of_each_run(spark):
    rows = [
        ("b", 1, 2, "x", None), ("a", 1, 1, "x", 3), ("a", 2, 1, "y", None),
        ("c", 2, 3, "y", None), ("c", 1, 3, "z", 5), ("c", 3, 3, "n", 1),
    ]
    batches = spark.createDataFrame(rows, "run_id string, item_id bigint, as_of int, title string, episodes int")
    found = {(r.run_id, r.item_id): (r.change, r.prev_run_id, r.changed_columns) for r in cat.load_changes(batches, ["title", "episodes"]).collect()}
    assert found == {
        ("a", 1): ("new", None, []), ("a", 2): ("new", None, []), ("c", 3): ("new", None, []),
        ("b", 1): ("changed", "a", ["episodes"]), ("c", 1): ("changed", "b", ["episodes", "title"]),
    }


def test_published_history_is_ranked_and_left_alone(spark, sf):
    for _ in range(2):
        view = etl_jobs.publish_history(spark, sf)
        want = jobs.season_rank_history(spark, sf).where("not isnan(score)")
        columns = ["year", "season", "season_rank", "item_id", "run_id", "score", "members"]
        assert_same(view, want.select(*columns).collect(), columns)
