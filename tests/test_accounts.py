"""Account requests replayed in rounds, against one after the other in plain Python."""

import datetime as dt
import random

import pytest

from kinoflow.operators import accounts

DAY = dt.datetime(2026, 5, 1)
REQUESTS = "request_id bigint, ts timestamp, kind string, user_id bigint, username string, email string, identifier string"
ACCOUNTS = "user_id bigint, username string, email string, created_at timestamp, updated_at timestamp"


def one_by_one(requests, stored):
    held = {uid: list(rest) for uid, *rest in stored}
    first_id = max(held)
    for i, ts, kind, uid, name, mail, _ in sorted(requests):
        if kind == "register" and not any(v[0] == name or v[1] == mail for v in held.values()):
            held[first_id + i] = [name, mail, ts, ts]
        if kind == "update" and uid in held:
            others = [v for k, v in held.items() if k != uid]
            if not any((name and v[0] == name) or (mail and v[1] == mail) for v in others):
                held[uid] = [name or held[uid][0], mail or held[uid][1], held[uid][2], ts]
    return sorted((k, *v) for k, v in held.items())


def test_validation_names_every_error(spark):
    rows = [
        (1, DAY, "register", None, "", "a@b.c", None), (2, DAY, "register", None, None, "a@bc", None), (3, DAY, "register", None, "x", " a@b.c", None),
        (4, DAY, "register", None, " ", "a@b.c", None), (5, DAY, "update", 1, None, "bad", None), (6, DAY, "register", None, "x", None, None),
    ]
    found = accounts.validate_registrations(spark.createDataFrame(rows, REQUESTS)).collect()
    assert {r.request_id: (r.valid, r.errors) for r in found} == {
        1: (False, ["missing_username"]), 2: (False, ["missing_username", "bad_email"]), 3: (False, ["bad_email"]),
        4: (True, []), 6: (False, ["bad_email"]),
    }


@pytest.mark.parametrize("seed", [0, 4])
def test_rounds_equal_a_replay_in_order(spark, seed):
    """A third of the made-up requests ask for the same username, and another third for the same email."""
    draw = random.Random(seed)
    names, mails = [f"n{i}" for i in range(12)], [f"e{i}@x.yz" for i in range(12)]
    stored = [(i + 1, names[i + 4], mails[i + 4], DAY, DAY) for i in range(8)]

    def pick(values, always):
        return (values[0] if draw.random() < 0.35 else draw.choice(values)) if always or draw.random() < 0.7 else None

    requests = []
    for i in range(1, 61):
        new = draw.random() < 0.4
        uid = None if new else draw.choice([1, 2, 3, 4, 77, None, 9, 12])
        requests.append((i, DAY + dt.timedelta(hours=i), "register" if new else "update", uid, pick(names, new), pick(mails, new), None))
    found = accounts.replay_requests(spark.createDataFrame(requests, REQUESTS), spark.createDataFrame(stored, ACCOUNTS))
    assert sorted(map(tuple, found.collect())) == one_by_one(requests, stored)


def test_a_value_that_all_want_is_settled_at_once(spark):
    requests = [(i, DAY, "register", None, f"user{i}", "same@x.yz", None) for i in range(1, 301)]
    held = [(1, "a", "b@x.yz", DAY, DAY)]
    frames = spark.createDataFrame(requests, REQUESTS).withColumn("user_id", accounts.F.col("request_id") + 1), spark.createDataFrame(held, ACCOUNTS)
    left, current = accounts.settle_round(*frames)
    left, current = accounts.settle_round(left, current)
    assert left.count() == 0 and {r.username for r in current.collect()} == {"a", "user1"}
