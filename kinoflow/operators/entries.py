"""Watch-list changes: validate, classify and replay the command log.

``list_commands`` rows are ``(seq, ts, user_id, item_id, op, body)`` with
``op`` in add, update, delete, toggle and ``body`` a JSON request with
camelCase fields. An absent field and an explicit null differ: null clears.

The replay folds each (user, item)'s commands in ``seq`` order with Spark's
``aggregate`` higher-order function, starting from the current entry. Keys are
(user, item) pairs, so a user with thousands of entries is spread over many
groups; only keys that have commands are folded, the rest pass through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinoflow.functions import json as J

LIST_STATUSES = ["WATCHING", "COMPLETED", "ON_HOLD", "DROPPED", "PLAN_TO_WATCH"]

ENTRY_STATE_COLUMNS = [
    "list_status", "personal_rating", "notes", "episodes_watched", "start_date", "completed_date",
    "is_favorite", "tags", "updated_at",
]


def parsed_commands(commands: DataFrame) -> DataFrame:
    """Commands once per ``seq`` (client retries repeat rows exactly), with the body's
    fields pulled out: presence flags keep an absent field apart from a null one."""
    v = J.parse(F.col("body"))
    df = commands.dropDuplicates(["seq"]).withColumn("_v", v)
    ok = F.coalesce(J.kind(F.col("_v")) == "OBJECT", F.lit(False))

    def fld(name: str) -> Column:
        return J.field(F.col("_v"), f"$.{name}")

    status = J.as_string(fld("status"))
    return df.select(
        "seq", "ts", "user_id", "item_id", "op",
        ok.alias("ok_json"),
        J.present(fld("animeId")).alias("has_anime"),
        fld("status").isNotNull().alias("status_present"),
        status.alias("status"),
        F.coalesce(status.isin(*LIST_STATUSES), F.lit(False)).alias("status_valid"),
        fld("personalRating").isNotNull().alias("rating_present"),
        F.when(J.is_number(fld("personalRating")), F.try_variant_get(fld("personalRating"), "$", "int")).alias("rating"),
        J.present(fld("personalRating")).alias("rating_nonnull"),
        J.as_json_integer(fld("personalRating")).alias("rating_int"),
        fld("notes").isNotNull().alias("notes_present"),
        J.as_string(fld("notes")).alias("notes"),
        fld("episodesWatched").isNotNull().alias("eps_present"),
        F.when(J.is_number(fld("episodesWatched")), F.try_variant_get(fld("episodesWatched"), "$", "bigint")).alias("eps"),
        J.present(fld("episodesWatched")).alias("eps_nonnull"),
        J.as_json_integer(fld("episodesWatched")).alias("eps_int"),
        fld("isFavorite").isNotNull().alias("fav_present"),
        F.when(J.kind(fld("isFavorite")) == "BOOLEAN", F.try_variant_get(fld("isFavorite"), "$", "boolean")).alias("fav"),
        fld("tags").isNotNull().alias("tags_present"),
        F.try_variant_get(fld("tags"), "$", "array<string>").alias("tags"),
    )


def validate_commands(parsed: DataFrame) -> DataFrame:
    """Every error of each add, update or toggle command, in a fixed order."""
    c = F.col
    adds = c("op").isin("add", "toggle")
    errs = F.when(
        ~c("ok_json"), F.array(F.lit("bad_json"))
    ).otherwise(
        F.array_compact(F.array(
            F.when(adds & ~c("has_anime"), F.lit("missing_item")),
            F.when((adds & ~c("status_present")) | (c("status_present") & ~c("status_valid")), F.lit("bad_status")),
            F.when(c("rating_nonnull") & ~F.coalesce(c("rating_int").between(0, 10), F.lit(False)), F.lit("bad_rating")),
            F.when(c("eps_nonnull") & ~F.coalesce(c("eps_int") >= 0, F.lit(False)), F.lit("bad_episodes")),
        ))
    )
    return parsed.where(c("op").isin("add", "update", "toggle")).select(
        "seq", "op", (F.size(errs) == 0).alias("valid"), errs.alias("errors")
    )


def split_owned(commands: DataFrame, entries: DataFrame) -> DataFrame:
    """Edits and deletes that address an existing entry ('applies') or not ('not_found')."""
    edits = commands.where(F.col("op").isin("update", "delete")).dropDuplicates(["seq"])
    keys = entries.select("user_id", "item_id").distinct().withColumn("_hit", F.lit(True))
    return edits.join(keys, ["user_id", "item_id"], "left").select(
        "seq", "user_id", "item_id", "op",
        F.when(F.col("_hit"), F.lit("applies")).otherwise(F.lit("not_found")).alias("outcome"),
    )


_STATE_TYPE = (
    "struct<exists:boolean,list_status:string,personal_rating:int,notes:string,episodes_watched:bigint,"
    "start_date:timestamp,completed_date:timestamp,is_favorite:boolean,tags:array<string>,"
    "updated_at:timestamp,last_seq:bigint>"
)


def _step(s: Column, c: Column) -> Column:
    """Apply one command ``c`` to entry state ``s``."""
    now = c["ts"]
    exists = F.coalesce(s["exists"], F.lit(False))
    op = c["op"]
    same_status = exists & (c["status"] == s["list_status"])
    is_add = (op == "add") | ((op == "toggle") & ~exists)
    is_delete = (op == "delete") | ((op == "toggle") & exists & F.coalesce(same_status, F.lit(False)))
    is_update = (op == "update") | ((op == "toggle") & exists & ~F.coalesce(same_status, F.lit(False)))
    toggle = op == "toggle"

    add_ok = c["ok_json"] & c["has_anime"] & c["status_valid"]
    delete_ok = exists & ((op == "delete") | c["ok_json"])
    update_ok = c["ok_json"] & exists & F.when(
        toggle, c["status_valid"]
    ).otherwise(~c["status_present"] | c["status_valid"])

    def keep_or(present: Column, new: Column, old: Column) -> Column:
        return F.when(present, new).otherwise(old)

    added = F.struct(
        F.lit(True).alias("exists"),
        c["status"].alias("list_status"),
        F.when(exists, keep_or(c["rating_present"], c["rating"], s["personal_rating"])).otherwise(c["rating"]).alias("personal_rating"),
        F.when(exists, keep_or(c["notes_present"], c["notes"], s["notes"])).otherwise(c["notes"]).alias("notes"),
        F.when(exists, s["episodes_watched"]).otherwise(F.lit(0).cast("bigint")).alias("episodes_watched"),
        F.when(c["status"] == "WATCHING", now).when(exists, s["start_date"]).alias("start_date"),
        F.when(c["status"] == "COMPLETED", now).alias("completed_date"),
        F.when(exists, s["is_favorite"]).otherwise(F.lit(False)).alias("is_favorite"),
        F.when(exists, s["tags"]).otherwise(F.array().cast("array<string>")).alias("tags"),
        now.alias("updated_at"),
        c["seq"].alias("last_seq"),
    )
    status_given = c["status_present"]
    new_status = keep_or(status_given, c["status"], s["list_status"])
    only_status = toggle
    updated = F.struct(
        F.lit(True).alias("exists"),
        new_status.alias("list_status"),
        keep_or(~only_status & c["rating_present"], c["rating"], s["personal_rating"]).alias("personal_rating"),
        keep_or(~only_status & c["notes_present"], c["notes"], s["notes"]).alias("notes"),
        keep_or(~only_status & c["eps_present"], c["eps"], s["episodes_watched"]).alias("episodes_watched"),
        F.when(status_given & (c["status"] == "WATCHING") & s["start_date"].isNull(), now)
        .otherwise(s["start_date"]).alias("start_date"),
        F.when(status_given & (c["status"] == "COMPLETED"), now).otherwise(s["completed_date"]).alias("completed_date"),
        keep_or(~only_status & c["fav_present"], c["fav"], s["is_favorite"]).alias("is_favorite"),
        keep_or(~only_status & c["tags_present"], c["tags"], s["tags"]).alias("tags"),
        now.alias("updated_at"),
        c["seq"].alias("last_seq"),
    )
    deleted = F.struct(
        F.lit(False).alias("exists"),
        *[F.lit(None).alias(x) for x in ENTRY_STATE_COLUMNS[:-1]],
        now.alias("updated_at"),
        c["seq"].alias("last_seq"),
    ).cast(_STATE_TYPE)
    already = c["seq"] <= F.coalesce(s["last_seq"], F.lit(-1).cast("bigint"))
    return (
        F.when(already, s)
        .when(is_add & add_ok, added.cast(_STATE_TYPE))
        .when(is_delete & delete_ok, deleted)
        .when(is_update & update_ok, updated.cast(_STATE_TYPE))
        .otherwise(s)
    )


def replay_commands(entries: DataFrame, commands: DataFrame) -> DataFrame:
    """Apply the command log to the entries.

    Returns every key with ``last_seq`` (the highest command applied to it) and
    ``deleted``; deleted keys stay as tombstones so that replaying a log
    twice, or in pieces on top of an earlier result, gives the same table.
    Readers keep the rows where ``deleted`` is false.
    """
    parsed = parsed_commands(commands)
    cmd_fields = [c for c in parsed.columns if c not in ("user_id", "item_id")]
    per_key = parsed.groupBy("user_id", "item_id").agg(
        F.array_sort(F.collect_list(F.struct(*cmd_fields))).alias("cmds")
    )
    has_seq = "last_seq" in entries.columns
    alive = ~F.col("deleted") if "deleted" in entries.columns else F.lit(True)
    start = entries.select(
        "user_id", "item_id",
        F.struct(
            alive.alias("exists"),
            *[F.col(x) for x in ENTRY_STATE_COLUMNS],
            (F.col("last_seq") if has_seq else F.lit(None).cast("bigint")).alias("last_seq"),
        ).cast(_STATE_TYPE).alias("s0"),
    )
    touched = per_key.join(start, ["user_id", "item_id"], "left")
    init = F.coalesce(
        F.col("s0"),
        F.struct(F.lit(False).alias("exists"), *[F.lit(None).alias(x) for x in ENTRY_STATE_COLUMNS],
                 F.lit(None).alias("last_seq")).cast(_STATE_TYPE),
    )
    out_cols = ENTRY_STATE_COLUMNS + ["last_seq"]
    folded = touched.select(
        "user_id", "item_id", F.aggregate("cmds", init, _step).alias("s")
    ).where(F.col("s.last_seq").isNotNull() | F.col("s.exists")).select(
        "user_id", "item_id", *[F.col(f"s.{x}").alias(x) for x in out_cols], (~F.col("s.exists")).alias("deleted")
    )
    untouched = start.join(per_key.select("user_id", "item_id"), ["user_id", "item_id"], "left_anti").select(
        "user_id", "item_id", *[F.col(f"s0.{x}").alias(x) for x in out_cols], (~F.col("s0.exists")).alias("deleted")
    )
    return untouched.unionByName(folded)


def referential_outcomes(entries: DataFrame, users: DataFrame, items: DataFrame,
                         deleted_users: DataFrame, deleted_items: DataFrame) -> DataFrame:
    """Per affected entry, the first of: orphan_user, orphan_item, cascade_deleted
    (its user is deleted) and blocks_item_delete (its item is to be deleted while
    the entry survives, so that deletion is refused)."""
    def flag(keys: DataFrame, col: str, name: str) -> DataFrame:
        return keys.select(col).distinct().withColumn(name, F.lit(True))

    j = (
        entries.select("entry_id", "user_id", "item_id")
        .join(flag(users, "user_id", "_user"), "user_id", "left")
        .join(flag(items, "item_id", "_item"), "item_id", "left")
        .join(flag(deleted_users, "user_id", "_del_user"), "user_id", "left")
        .join(flag(deleted_items, "item_id", "_del_item"), "item_id", "left")
    )
    outcome = (
        F.when(F.col("_user").isNull(), F.lit("orphan_user"))
        .when(F.col("_item").isNull(), F.lit("orphan_item"))
        .when(F.col("_del_user").isNotNull(), F.lit("cascade_deleted"))
        .when(F.col("_del_item").isNotNull(), F.lit("blocks_item_delete"))
    )
    return j.select("entry_id", "user_id", "item_id", outcome.alias("outcome")).where(F.col("outcome").isNotNull())


def backfill(items: DataFrame, wanted: DataFrame, projected: DataFrame) -> DataFrame:
    """Add wanted items missing from ``items`` from their latest projected record
    (fetch order: page ``fetched_at``, then position); existing items never change."""
    from kinoflow.operators.ingest import last_per_key

    misses = wanted.select("item_id").distinct().join(items.select("item_id"), "item_id", "left_anti")
    candidates = projected.join(misses, "item_id", "left_semi")
    latest = last_per_key(candidates, ["item_id"], ["fetched_at", "pos", "feed", "page", "run_id"])
    cols = ["item_id", "title", "description", "image_url", "genres", "episodes", "status", "score", "year",
            "rating", "studios"]
    return items.select(*cols, F.lit(False).alias("added")).unionByName(
        latest.select(*cols, F.lit(True).alias("added"))
    )
