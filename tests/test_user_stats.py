import pytest

from kinoflow.plans import user_jobs as jobs
from tests.compare import assert_same

CASES = [
    ("enrich_entries", jobs.enrich_entries, jobs.ENRICH_ENTRIES_SQL),
    ("status_counts", jobs.status_counts, jobs.STATUS_COUNTS_SQL),
    ("watch_time", jobs.watch_time, jobs.WATCH_TIME_SQL),
    ("rating_histogram", jobs.rating_histogram, jobs.RATING_HISTOGRAM_SQL),
    ("average_ratings", jobs.average_ratings, jobs.AVERAGE_RATINGS_SQL),
    ("completion_rates", jobs.completion_rates, jobs.COMPLETION_RATES_SQL),
    ("monthly_activity", jobs.monthly_activity, jobs.MONTHLY_ACTIVITY_SQL),
    ("dashboard_metrics", jobs.dashboard_metrics, jobs.DASHBOARD_METRICS_SQL),
    ("active_genre_counts", jobs.active_genre_counts, jobs.ACTIVE_GENRE_COUNTS_SQL),
    ("engagement_tiers", jobs.engagement_tiers, jobs.ENGAGEMENT_TIERS_SQL),
    ("top_genres", jobs.top_genres, jobs.TOP_GENRES_SQL),
    ("top_studios", jobs.top_studios, jobs.TOP_STUDIOS_SQL),
    ("year_distribution", jobs.year_distribution, jobs.YEAR_DISTRIBUTION_SQL),
    ("list_page", jobs.list_page, jobs.LIST_PAGE_SQL),
    ("annotate_membership", jobs.annotate_membership, jobs.ANNOTATE_MEMBERSHIP_SQL),
    ("recent_searches", jobs.recent_searches, jobs.RECENT_SEARCHES_SQL),
    ("taste_profiles", jobs.taste_profiles, jobs.TASTE_PROFILES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf, duck, name, job, sql):
    df = job(spark, sf)
    rel = duck.sql(sql)
    assert_same(df, rel.fetchall(), columns=rel.columns)


def test_report_agrees_with_parts(spark, sf):
    report = {r.user_id: r for r in jobs.user_stats_report(spark, sf).collect()}
    counts = {r.user_id: r for r in jobs.status_counts(spark, sf).collect()}
    watch = {r.user_id: r for r in jobs.watch_time(spark, sf).collect()}
    genres = {}
    for r in jobs.top_genres(spark, sf).collect():
        genres.setdefault(r.user_id, []).append((r.rank, r.genre, r["count"]))
    assert report.keys() == counts.keys()
    for uid, r in report.items():
        assert r.total == counts[uid].total
        assert r.watch_days == watch[uid].watch_days
        assert [(g.genre, g["count"]) for g in r.top_genres] == [(g, c) for _, g, c in sorted(genres.get(uid, []))]
        assert len(r.monthly_activity) == 12
        assert r.excellent + r.great + r.good + r.poor + r.unrated == r.total
