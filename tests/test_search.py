import pytest

from kinoflow.plans import search_jobs as jobs
from tests.compare import assert_same

CASES = [
    ("filter_all_genres", jobs.filter_all_genres, jobs.FILTER_ALL_GENRES_SQL),
    ("filter_year_range", jobs.filter_year_range, jobs.FILTER_YEAR_RANGE_SQL),
    ("filter_any_status", jobs.filter_any_status, jobs.FILTER_ANY_STATUS_SQL),
    ("filter_score_range", jobs.filter_score_range, jobs.FILTER_SCORE_RANGE_SQL),
    ("search_titles", jobs.search_titles, jobs.SEARCH_TITLES_SQL),
    ("ranked_page", jobs.ranked_page, jobs.RANKED_PAGE_SQL),
    ("recent_with_backfill", jobs.recent_with_backfill, jobs.RECENT_WITH_BACKFILL_SQL),
    ("faceted_search", jobs.faceted_search, jobs.FACETED_SEARCH_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf, duck, name, job, sql):
    df = job(spark, sf)
    rel = duck.sql(sql)
    assert_same(df, rel.fetchall(), columns=rel.columns)


def test_sample_ranked_repeatable_and_spread(spark, sf):
    a = {r.user_id: r.item_id for r in jobs.sample_ranked(spark, sf).collect()}
    b = {r.user_id: r.item_id for r in jobs.sample_ranked(spark, sf).collect()}
    users = spark.read.parquet(f"{sf}/accounts.parquet").count()
    assert a == b and len(a) == users
    assert len(set(a.values())) > 50
