import datetime as dt

from pyspark.sql import functions as F

from kinoflow.operators import entries as ent
from kinoflow.plans import entry_jobs as jobs
from tests.compare import assert_same, normalize

T0 = dt.datetime(2026, 1, 1)


def _entries(spark, rows):
    schema = (
        "user_id bigint, item_id bigint, list_status string, personal_rating int, notes string, "
        "episodes_watched bigint, start_date timestamp, completed_date timestamp, is_favorite boolean, "
        "tags array<string>, updated_at timestamp"
    )
    return spark.createDataFrame(rows, schema)


def _commands(spark, rows):
    return spark.createDataFrame(rows, "seq bigint, ts timestamp, user_id bigint, item_id bigint, op string, body string")


def _state(df):
    return {(r.user_id, r.item_id): r for r in df.where(~F.col("deleted")).collect()}


def test_add_update_toggle_delete_rules(spark):

    def t(h):
        return T0 + dt.timedelta(hours=h)

    entries = _entries(spark, [(1, 10, "PLAN_TO_WATCH", 5, "n", 3, None, t(-5), True, ["x"], t(-1))])
    cmds = _commands(spark, [
        (1, t(1), 1, 10, "update", '{"status": "WATCHING", "notes": null}'),
        (2, t(2), 1, 10, "update", '{"status": "WATCHING"}'),
        (3, t(3), 1, 10, "update", '{"status": "bogus", "personalRating": 9}'),
        (3, t(3), 1, 10, "update", '{"status": "bogus", "personalRating": 9}'),
        (4, t(4), 1, 11, "add", '{"animeId": 11, "status": "COMPLETED", "personalRating": 8}'),
        (5, t(5), 1, 11, "add", '{"animeId": 11, "status": "DROPPED"}'),
        (6, t(6), 1, 12, "toggle", '{"animeId": 12, "status": "WATCHING"}'),
        (7, t(7), 1, 12, "toggle", '{"animeId": 12, "status": "WATCHING"}'),
        (8, t(8), 1, 13, "update", '{"status": "WATCHING"}'),
        (9, t(9), 1, 10, "delete", None),
        (10, t(10), 1, 14, "add", '{"status": "WATCHING"'),
    ])
    s = _state(ent.replay_commands(entries, cmds))
    assert set(s) == {(1, 11)}
    e = s[(1, 11)]
    # the add on an existing entry keeps the rating, and a non-COMPLETED status clears completed_date
    assert e.list_status == "DROPPED" and e.personal_rating == 8 and e.completed_date is None
    assert e.episodes_watched == 0 and e.is_favorite is False and e.tags == [] and e.updated_at == t(5)


def test_update_sets_start_only_once_and_clears_with_null(spark):

    def t(h):
        return T0 + dt.timedelta(hours=h)

    entries = _entries(spark, [(1, 10, "PLAN_TO_WATCH", 5, "n", 3, None, None, False, [], t(-1))])
    cmds = _commands(spark, [
        (1, t(1), 1, 10, "update", '{"status": "WATCHING", "notes": null}'),
        (2, t(2), 1, 10, "update", '{"status": "WATCHING", "personalRating": null}'),
        (3, t(3), 1, 10, "update", '{"status": "COMPLETED"}'),
        (4, t(4), 1, 10, "update", '{"status": "DROPPED"}'),
    ])
    e = _state(ent.replay_commands(entries, cmds))[(1, 10)]
    assert e.start_date == t(1) and e.notes is None and e.personal_rating is None
    assert e.completed_date == t(3) and e.list_status == "DROPPED" and e.updated_at == t(4)


def test_replay_in_pieces_equals_whole(spark, sf):
    entries = spark.read.parquet(f"{sf}/list_entries.parquet")
    commands = spark.read.parquet(f"{sf}/list_commands.parquet")
    cols = ["user_id", "item_id", "list_status", "personal_rating", "notes", "episodes_watched",
            "start_date", "completed_date", "is_favorite", "tags", "updated_at"]
    whole = ent.replay_commands(entries, commands).where(~F.col("deleted")).select(*cols)
    cut = commands.approxQuantile("seq", [0.5], 0.0)[0]
    first = ent.replay_commands(entries, commands.where(F.col("seq") <= cut))
    second = ent.replay_commands(first, commands.where(F.col("seq") > cut))
    again = ent.replay_commands(second, commands)
    assert normalize(second.where(~F.col("deleted")).select(*cols).collect()) == normalize(whole.collect())
    assert normalize(again.where(~F.col("deleted")).select(*cols).collect()) == normalize(whole.collect())


def test_split_owned_matches_sql(spark, sf, duck):
    rel = duck.sql(jobs.SPLIT_OWNED_COMMANDS_SQL)
    assert_same(jobs.split_owned_commands(spark, sf), rel.fetchall(), rel.columns)


def test_referential_matches_sql(spark, sf, duck):
    rel = duck.sql(jobs.APPLY_REFERENTIAL_RULES_SQL)
    assert_same(jobs.apply_referential_rules(spark, sf), rel.fetchall(), rel.columns)


def test_validate_errors(spark):
    cmds = _commands(spark, [
        (1, T0, 1, 1, "add", None),
        (2, T0, 1, 1, "add", '{"status": "watching", "personalRating": 11, "episodesWatched": -1}'),
        (3, T0, 1, 1, "update", '{"personalRating": 7.5}'),
        (4, T0, 1, 1, "toggle", '{"animeId": 1, "status": "WATCHING", "personalRating": null}'),
        (5, T0, 1, 1, "delete", None),
    ])
    got = {r.seq: r.errors for r in ent.validate_commands(ent.parsed_commands(cmds)).collect()}
    assert got == {
        1: ["bad_json"],
        2: ["missing_item", "bad_status", "bad_rating", "bad_episodes"],
        3: ["bad_rating"],
        4: [],
    }
