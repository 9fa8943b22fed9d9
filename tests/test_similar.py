"""Similar titles against reference SQL, and lists of any length."""

from kinoflow.operators import similar


def test_long_lists_are_compared_in_blocks(spark):
    lists = {1: range(60), 2: range(20, 45), 3: [3, 3, 50], 4: [99]}
    rows = [(user, item) for user, items in lists.items() for item in items] + [(None, 1), (5, None)]
    entries = spark.createDataFrame(rows, "user_id bigint, item_id bigint")
    users = {item: {u for u, items in lists.items() if item in items} for item in [*range(60), 99]}
    want = {(a, b): len(users[a] & users[b]) for a in users for b in users if a < b and users[a] & users[b]}
    for block in (7, 1000):
        found = similar.shared_users(entries, block)
        assert {(r.a, r.b): r.shared for r in found.collect()} == want
        assert all((r.size_a, r.size_b) == (len(users[r.a]), len(users[r.b])) for r in found.collect())


def test_pairs_are_counted_where_they_are_made(spark):
    """Longer lists make more pairs, but no more rows to shuffle than entries."""
    entries = spark.range(40).selectExpr("id % 2 as user_id", "id as item_id")
    plan = similar.shared_users(entries)._jdf.queryExecution().executedPlan().toString()
    before, _, after = plan.partition("collect_list")
    assert "Exchange" not in before and "Exchange" in after
