"""Account requests: validation, conflicts, login resolution and ordered replay.

``account_requests`` rows are ``(request_id, ts, kind, user_id, username,
email, identifier)`` with ``kind`` in register, login and update. Usernames and
emails are unique and compared exactly (case-sensitive, untrimmed).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Well-formed email: non-space, non-@ characters, one @, then such characters
# with a dot that is neither first nor last. (?U) makes \\s Unicode-aware.
EMAIL_PATTERN = r"(?U)^[^\s@]+@[^\s@]+\.[^\s@]+\z"


def validate_registrations(requests: DataFrame) -> DataFrame:
    """Every error of each registration, in order: missing_username, bad_email."""
    regs = requests.where(F.col("kind") == "register")
    u, e = F.col("username"), F.col("email")
    errors = F.array_compact(F.array(
        F.when(u.isNull() | (u == ""), F.lit("missing_username")),
        F.when(e.isNull() | ~e.rlike(EMAIL_PATTERN), F.lit("bad_email")),
    ))
    return regs.select("request_id", (F.size(errors) == 0).alias("valid"), errors.alias("errors"))


def signup_retention(accounts: DataFrame, actions: DataFrame) -> DataFrame:
    """Per sign-up month and month since: how many of its accounts were active.

    Months run up to the latest action of any kind; ``inactive`` is no
    activity, and neither is what came before the sign-up. Actions are first
    reduced to the latest one per user and month.
    """
    def month(c: str) -> Column:
        return F.trunc(F.col(c), "month")

    last = actions.agg(F.max(month("ts"))).first()[0]
    members = accounts.where("created_at is not null").select("user_id", "created_at", month("created_at").alias("cohort")).distinct()
    since = F.months_between(F.lit(last).cast("date"), "cohort").cast("int")
    cohorts = members.groupBy("cohort").agg(F.count("*").alias("cohort_size")).where(since >= 0)
    cohorts = cohorts.select("*", F.explode(F.sequence(F.lit(0), since)).alias("month_index"))
    seen = actions.where("not action <=> 'inactive'").groupBy("user_id", month("ts").alias("month")).agg(F.max("ts").alias("ts"))
    active = members.join(seen, "user_id").where("ts >= created_at")
    active = active.withColumn("month_index", F.months_between("month", "cohort").cast("int"))
    active = active.groupBy("cohort", "month_index").agg(F.count("*").alias("active"))
    size, users = F.col("cohort_size"), F.coalesce("active", F.lit(0))
    return cohorts.join(active, ["cohort", "month_index"], "left").select(
        "cohort", "month_index", "cohort_size", users.alias("active_users"), (users / size).alias("retention")
    )


def registration_conflicts(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Whether each registration clashes with a stored account: 'username' first,
    then 'email'. Two equi-joins on distinct keys, never one OR join."""
    regs = requests.where(F.col("kind") == "register").select("request_id", "username", "email")
    names = accounts.select("username").distinct().withColumn("_n", F.lit(True))
    mails = accounts.select("email").distinct().withColumn("_e", F.lit(True))
    j = regs.join(names, "username", "left").join(mails, "email", "left")
    conflict = F.when(F.col("_n"), F.lit("username")).when(F.col("_e"), F.lit("email"))
    return j.select("request_id", "username", "email", conflict.alias("conflict"))


def resolve_logins(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each login's account: by user id when given, else the smallest user id whose
    username or email equals the identifier exactly."""
    logins = requests.where(F.col("kind") == "login").select("request_id", F.col("user_id").alias("_uid"), "identifier")
    keys = accounts.select(
        "user_id", F.explode(F.array("username", "email")).alias("identifier")
    ).where(F.col("identifier").isNotNull()).groupBy("identifier").agg(F.min("user_id").alias("_by_ident"))
    j = logins.join(keys, "identifier", "left")
    target = j.select("request_id", F.when(F.col("_uid").isNotNull(), F.col("_uid")).otherwise(F.col("_by_ident")).alias("_t"))
    acc = accounts.select(F.col("user_id").alias("_t"), "user_id", "username", "email", "created_at")
    return target.join(acc, "_t", "left").select("request_id", "user_id", "username", "email", "created_at")


def _replay_group(pdf: pd.DataFrame) -> pd.DataFrame:
    """Replay one group's requests in order against its accounts (rows with
    ``request_id`` NULL are the starting accounts)."""
    start = pdf[pdf["request_id"].isna()]
    reqs = pdf[pdf["request_id"].notna()].sort_values("request_id", key=lambda ids: ids.map(int))
    by_id = {int(r.user_id): [r.username, r.email, r.created_at, r.updated_at] for r in start.itertuples()}
    names = {v[0]: k for k, v in by_id.items()}
    mails = {v[1]: k for k, v in by_id.items()}
    for r in reqs.itertuples():
        if r.kind == "register":
            if not r.valid or r.username in names or r.email in mails:
                continue
            uid = int(r.new_user_id)
            by_id[uid] = [r.username, r.email, r.ts, r.ts]
            names[r.username] = uid
            mails[r.email] = uid
        elif r.kind == "update":
            uid = None if pd.isna(r.user_id) else int(r.user_id)
            if uid is None or uid not in by_id:
                continue
            new_name = None if pd.isna(r.username) else r.username
            new_mail = None if pd.isna(r.email) else r.email
            if new_name is not None and names.get(new_name, uid) != uid:
                continue
            if new_mail is not None and mails.get(new_mail, uid) != uid:
                continue
            row = by_id[uid]
            if new_name is not None:
                names.pop(row[0], None)
                row[0] = new_name
                names[new_name] = uid
            if new_mail is not None:
                mails.pop(row[1], None)
                row[1] = new_mail
                mails[new_mail] = uid
            row[3] = r.ts
    out = [(uid, v[0], v[1], v[2], v[3]) for uid, v in by_id.items()]
    return pd.DataFrame(out, columns=["user_id", "username", "email", "created_at", "updated_at"])


def _components(edges: DataFrame) -> DataFrame:
    """Connected components of a bipartite (node, key) graph by label propagation.

    In each round a node takes the smallest label among its neighbours, then
    the label that this label's own node has by now, so long chains take few
    rounds. It goes on until no label changes. Returns ``node, component``.
    """
    spark = edges.sparkSession
    labels = edges.select("node").distinct().withColumn("component", F.col("node"))
    while True:
        key_min = edges.join(labels, "node").groupBy("key").agg(F.min("component").alias("k_comp"))
        new = edges.join(key_min, "key").groupBy("node").agg(F.min("k_comp").alias("component"))
        ahead = new.select(F.col("node").alias("component"), F.col("component").alias("next"))
        new = new.join(ahead, "component").select("node", F.col("next").alias("component")).checkpoint()
        changed = new.join(labels.withColumnRenamed("component", "old"), "node").where(
            F.col("component") != F.col("old")
        ).limit(1).count()
        labels = new
        if changed == 0:
            return labels


def _written(df: DataFrame) -> DataFrame:
    """``df`` kept in the checkpoint folder, so that the next round starts from files."""
    return df.checkpoint()


def _holders(accounts: DataFrame, requests: DataFrame) -> DataFrame:
    """Open requests with what they meet now: their own account and who holds the values they ask for."""
    own = accounts.select("user_id", F.col("username").alias("own_name"), F.col("email").alias("own_mail"))
    names = accounts.where("username is not null").groupBy("username").agg(F.min("user_id").alias("name_of"))
    mails = accounts.where("email is not null").groupBy("email").agg(F.min("user_id").alias("mail_of"))
    return requests.join(own, "user_id", "left").join(names, "username", "left").join(mails, "email", "left")


def settle_round(requests: DataFrame, accounts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Settle all requests that no earlier open one can influence; return the open ones and the accounts.

    ``requests`` hold ``user_id`` (the new account's for a registration) and
    ``kind``. A request depends on its account, on the values it asks for, and
    on those it gives up. The earliest open request is found for each of these
    by a minimum, which combines before the shuffle, so a value that very many
    ask for spreads over all tasks. Such requests need not wait for each other
    either: a value stays taken until its holder's next request.
    """
    met = _written(_holders(accounts, requests))
    is_update = F.col("kind") == "update"

    def keyed(prefix: str, value: str) -> Column:
        return F.concat(F.lit(prefix), F.col(value).cast("string"))

    touched = F.array_distinct(F.array_compact(F.array(
        keyed("u:", "user_id"), keyed("n:", "username"), keyed("e:", "email"),
        F.when(F.col("username").isNotNull(), keyed("n:", "own_name")), F.when(F.col("email").isNotNull(), keyed("e:", "own_mail")),
    )))
    keys = met.select("request_id", F.explode(touched).alias("key"))
    first = keys.groupBy("key").agg(F.min("request_id").alias("first"))
    waiting = keys.join(first, "key").groupBy("request_id").agg(F.max(F.col("first") < F.col("request_id")).alias("waits"))
    turn = met.where(is_update).groupBy("user_id").agg(F.min("request_id").alias("turn"))

    def taken(holder: str) -> tuple[DataFrame, Column]:
        """Whether another account holds the value when this request has its turn."""
        return turn.select(F.col("user_id").alias(holder), F.col("turn").alias(f"{holder}_turn")), (
            F.col(holder).isNotNull() & (F.col(holder) != F.col("user_id"))
            & (~F.col("waits") | F.col(f"{holder}_turn").isNull() | (F.col(f"{holder}_turn") >= F.col("request_id")))
        )

    (names, name_taken), (mails, mail_taken) = taken("name_of"), taken("mail_of")
    judged = met.join(waiting, "request_id", "left").fillna(False, ["waits"]).join(names, "name_of", "left").join(mails, "mail_of", "left")
    unknown = is_update & (F.col("user_id").isNull() | (F.col("own_name").isNull() & F.col("own_mail").isNull() & ~F.col("waits")))
    fate = F.when(name_taken | mail_taken | unknown, "refused").when(~F.col("waits"), "applied").otherwise("open")
    judged = _written(judged.select(*requests.columns, fate.alias("fate")))
    applied = judged.where("fate = 'applied'")
    changes = applied.where(is_update).select("user_id", F.struct("username", "email", "ts").alias("change"))
    changed = accounts.join(changes, "user_id", "left").select(
        "user_id", F.coalesce("change.username", "username").alias("username"), F.coalesce("change.email", "email").alias("email"),
        "created_at", F.coalesce("change.ts", "updated_at").alias("updated_at"),
    )
    added = applied.where(~is_update).select("user_id", "username", "email", F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"))
    return judged.where("fate = 'open'").select(*requests.columns), _written(changed.unionByName(added))


#: Rounds before chains of requests, each of which waits for the one before, are replayed by group.
ROUNDS = 6


def replay_requests(requests: DataFrame, accounts: DataFrame, kinds: tuple[str, ...] = ("register", "update"),
                    validity: DataFrame | None = None, rounds: int = ROUNDS) -> DataFrame:
    """Apply registrations and updates in request order with uniqueness checks.

    Most requests have nothing to do with each other. Every round settles all
    whose turn it is (``settle_round``). What is left after ``rounds`` are
    chains in which each request waits for the one before; they are replayed
    in order, connected group by connected group.
    """
    reqs = requests.where(F.col("kind").isin(*kinds))
    if validity is not None:
        reqs = reqs.join(validity.where("not valid").select("request_id"), "request_id", "left_anti")
    base_id = accounts.agg(F.max("user_id")).first()[0] or 0
    new_id = F.when(F.col("kind") == "register", F.lit(base_id) + F.col("request_id")).otherwise(F.col("user_id"))
    open_requests = _written(reqs.select("request_id", "ts", "kind", new_id.alias("user_id"), "username", "email"))
    current = accounts.select("user_id", "username", "email", "created_at", "updated_at")
    for _ in range(rounds):
        if open_requests.isEmpty():
            return current
        open_requests, current = settle_round(open_requests, current)
    return current if open_requests.isEmpty() else replay_groups(open_requests, current)


def replay_groups(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Replay requests in order within each group that shares user ids, usernames or emails.

    Those values link requests, and the accounts holding them, into connected
    components, found by label propagation; ``applyInPandas`` replays each.
    Accounts no request touches pass through unchanged.
    """
    reqs = requests.withColumns({"valid": F.lit(True), "new_user_id": F.when(F.col("kind") == "register", F.col("user_id"))})
    acc = accounts.select("user_id", "username", "email", "created_at", "updated_at")
    # Keys a request touches; an update also frees the values its account holds.
    req_keys = reqs.select(
        F.concat(F.lit("r"), F.col("request_id").cast("string")).alias("node"),
        F.explode(F.array(
            F.when(F.col("kind") == "update", F.concat(F.lit("u:"), F.col("user_id").cast("string"))),
            F.concat(F.lit("n:"), F.col("username")),
            F.concat(F.lit("e:"), F.col("email")),
        )).alias("key"),
    ).where(F.col("key").isNotNull())
    acc_keys = acc.select(
        F.concat(F.lit("a"), F.col("user_id").cast("string")).alias("node"),
        F.explode(F.array(
            F.concat(F.lit("u:"), F.col("user_id").cast("string")),
            F.concat(F.lit("n:"), F.col("username")),
            F.concat(F.lit("e:"), F.col("email")),
        )).alias("key"),
    ).where(F.col("key").isNotNull())
    touched_keys = req_keys.select("key").distinct()
    edges = req_keys.unionByName(acc_keys.join(touched_keys, "key", "left_semi"))
    comp = _components(edges)
    req_rows = reqs.join(
        comp.where(F.col("node").startswith("r")).select(
            F.substring("node", 2, 40).cast("bigint").alias("request_id"), "component"
        ), "request_id",
    )
    acc_comp = comp.where(F.col("node").startswith("a")).select(
        F.substring("node", 2, 40).cast("bigint").alias("user_id"), "component"
    )
    acc_rows = acc.join(acc_comp, "user_id")
    cols = ["component", "request_id", "kind", "user_id", "username", "email", "ts", "valid", "new_user_id",
            "created_at", "updated_at"]
    group_rows = req_rows.select(
        "component", "request_id", "kind", "user_id", "username", "email", "ts", "valid", "new_user_id",
        F.lit(None).cast("timestamp").alias("created_at"), F.lit(None).cast("timestamp").alias("updated_at"),
    ).unionByName(acc_rows.select(
        "component", F.lit(None).cast("bigint").alias("request_id"), F.lit(None).cast("string").alias("kind"),
        "user_id", "username", "email", F.lit(None).cast("timestamp").alias("ts"),
        F.lit(None).cast("boolean").alias("valid"), F.lit(None).cast("bigint").alias("new_user_id"),
        "created_at", "updated_at",
    )).select(*cols)
    # A nullable whole-number column reaches pandas as floats, which cannot hold every id.
    ids = ["request_id", "user_id", "new_user_id"]
    group_rows = group_rows.withColumns({c: F.col(c).cast("string") for c in ids})
    replayed = group_rows.groupBy("component").applyInPandas(
        lambda pdf: _replay_group(pdf),
        "user_id bigint, username string, email string, created_at timestamp, updated_at timestamp",
    )
    untouched = acc.join(acc_comp.select("user_id"), "user_id", "left_anti")
    return untouched.unionByName(replayed)
