"""The published season ranking, kept up load by load."""

import datetime as dt
import random

from kinoflow.operators import catalog as cat
from kinoflow.plans import ranking_jobs

LOAD = "run_id string, item_id bigint, year bigint, season string, score double, members bigint, processed_at timestamp"


def places(catalog):
    """Item to (year, season, rank), in plain Python."""
    found, rows = {}, [(i, *row) for i, row in catalog.items() if row[0] and row[1] and (row[2] or 0) > 0]
    for season in {row[1:3] for row in rows}:
        ordered = sorted((row for row in rows if row[1:3] == season), key=lambda r: (-r[3], r[4] is None, -(r[4] or 0), r[0]))
        found |= {row[0]: (*season, rank) for rank, row in enumerate(ordered, 1)}
    return found


def test_moves_of_all_loads(spark, tmp_path):
    draw = random.Random(3)
    loads = [
        {i: (draw.choice([2024, 2025, None]), draw.choice(["fall", "winter", None]), draw.choice([None, 0.0, 7.0, 8.0]), draw.choice([None, 5, 6]))
         for i in draw.sample(range(12), 7)} for _ in range(4)
    ]
    loads.append({i: (2025, "fall", None, 1) for i in range(12)})  # every item leaves the ranking
    rows = [(f"r{9 - n}", i, *row, dt.datetime(2026, 4, 1 + n)) for n, load in enumerate(loads) for i, row in load.items()]
    draw.shuffle(rows)
    frame, base = spark.createDataFrame([*rows, rows[0]], LOAD), str(tmp_path)
    frame.write.parquet(f"{base}/ranked_loads.parquet")
    want, catalog = set(), {}
    for n, load in enumerate(loads):
        before = places(catalog)
        catalog |= load
        after = places(catalog)
        gone = (None, None, None)
        want |= {
            (f"r{9 - n}", i, *before.get(i, gone), *after.get(i, gone)) for i in before.keys() | after.keys() if before.get(i) != after.get(i)
        }
    for _ in range(2):  # applying the loads again changes nothing
        found = list(map(tuple, ranking_jobs.season_rank_upkeep(spark, base).collect()))
        assert set(found) == want and len(found) == len(want)


def test_many_loads_are_applied_in_one_pass(spark, tmp_path):
    """The number of Spark jobs does not follow the number of loads, and spans of loads fit together."""
    draw = random.Random(5)
    loads = [{i: (2025, draw.choice(["fall", "winter"]), draw.choice([7.0, 8.0, None]), 1) for i in draw.sample(range(9), 4)} for _ in range(40)]
    rows = [(f"r{n:02}", i, *row, dt.datetime(2026, 4, 1)) for n, load in enumerate(loads) for i, row in load.items()]
    folder = str(tmp_path)
    ranking_jobs.apply_loads(spark.createDataFrame(rows, LOAD), folder)
    assert spark.read.parquet(f"{folder}/ranking").select("batch_id").distinct().count() == 1
    want, catalog = set(), {}
    for n, load in enumerate(loads):
        before, gone = places(catalog), (None, None, None)
        catalog |= load
        after = places(catalog)
        want |= {(n + 1, i, *before.get(i, gone), *after.get(i, gone)) for i in before.keys() | after.keys() if before.get(i) != after.get(i)}
    numbered = spark.createDataFrame([(int(r[0][1:]) + 1, *r[1:6]) for r in rows], "load int, item_id bigint, year bigint, season string, score double, members bigint")
    stays = cat.season_stays(numbered.where("false"), numbered)
    for together in (1, 300, 10_000):
        found = cat.whole_moves(cat.season_moves(stays, len(loads), together), "load").collect()
        assert set(map(tuple, found)) == want and len(found) == len(want)
    assert ranking_jobs.logged_moves(spark, folder).count() == len(want)
    assert {r.item_id: (r.year, r.season, r.season_rank) for r in ranking_jobs.current_ranking(spark, folder).collect()} == places(catalog)


def test_a_load_leaves_other_seasons_alone(spark, tmp_path):
    folder = str(tmp_path)
    first = [("a", 1, 2025, "fall", 8.0, 1, None), ("a", 2, 2025, "fall", 7.0, 1, None), ("a", 3, 2024, "winter", 5.0, 1, None)]
    second = [("b", 2, 2025, "fall", 9.0, 1, None)]
    ranking_jobs.apply_load(spark.createDataFrame(first, LOAD), "a", folder)
    ranking_jobs.apply_load(spark.createDataFrame(second, LOAD), "b", folder)
    written = spark.read.parquet(f"{folder}/ranking").where("batch_id = 1").select("year", "season").distinct().collect()
    assert [tuple(r) for r in written] == [(2025, "fall")]
    found = {(r.item_id, r.year, r.season, r.season_rank) for r in ranking_jobs.current_ranking(spark, folder).collect()}
    assert found == {(2, 2025, "fall", 1), (1, 2025, "fall", 2), (3, 2024, "winter", 1)}
