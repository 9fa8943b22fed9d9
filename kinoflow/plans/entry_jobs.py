"""Watch-list change jobs over ``list_entries``, ``list_commands`` and related tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinoflow.operators import entries as ent
from kinoflow.operators import ingest
from kinoflow.plans import sinks
from kinoflow.sources import read_table

# Deletion requests used by the referential check: every user whose id is a
# multiple of 97 and every item whose id is a multiple of 101.
USER_DELETION_MODULUS = 97
ITEM_DELETION_MODULUS = 101


def replay_list_commands(spark: SparkSession, base: str) -> DataFrame:
    """Apply the change log to the current entries; the new snapshot is written to a
    new folder, never over the entries it read."""
    out = ent.replay_commands(read_table(spark, base, "list_entries"), read_table(spark, base, "list_commands"))
    path = sinks.new_snapshot_dir(spark, "list_entries")
    sinks.write_table(out, path)
    return sinks.read_back(spark, path).where(~F.col("deleted")).select(
        "user_id", "item_id", "list_status", "personal_rating", "notes", "episodes_watched", "start_date",
        "completed_date", "is_favorite", "tags", "updated_at",
    )


def split_owned_commands(spark: SparkSession, base: str) -> DataFrame:
    """Edit and delete commands classified as applicable or not found."""
    return ent.split_owned(read_table(spark, base, "list_commands"), read_table(spark, base, "list_entries"))


def validate_list_commands(spark: SparkSession, base: str) -> DataFrame:
    """Every validation error of each add, update or toggle command."""
    return ent.validate_commands(ent.parsed_commands(read_table(spark, base, "list_commands")))


def apply_referential_rules(spark: SparkSession, base: str) -> DataFrame:
    """Orphans, cascaded user deletions and refused item deletions per entry."""
    users = read_table(spark, base, "accounts")
    items = read_table(spark, base, "titles")
    return ent.referential_outcomes(
        read_table(spark, base, "list_entries"), users, items,
        users.where(F.col("user_id") % USER_DELETION_MODULUS == 0),
        items.where(F.col("item_id") % ITEM_DELETION_MODULUS == 0),
    )


def backfill_items(spark: SparkSession, base: str) -> DataFrame:
    """The item table with items that commands or views ask for but it lacks."""
    commands = read_table(spark, base, "list_commands")
    actions = read_table(spark, base, "client_actions")
    wanted = commands.where(F.col("op").isin("add", "toggle") & F.col("item_id").isNotNull()).select(
        "item_id"
    ).unionByName(
        actions.where((F.col("action") == "view") & F.col("item_id").isNotNull()).select("item_id")
    )
    projected = ingest.project_items(ingest.scan_pages(read_table(spark, base, "feed_pages")))
    out = ent.backfill(read_table(spark, base, "titles"), wanted, projected)
    return out.select("item_id", "title", "genres", "episodes", "status", "score", "year", "added")


SPLIT_OWNED_COMMANDS_SQL = """
SELECT c.seq, c.user_id, c.item_id, c.op,
       CASE WHEN EXISTS (SELECT 1 FROM list_entries e WHERE e.user_id = c.user_id AND e.item_id = c.item_id)
            THEN 'applies' ELSE 'not_found' END AS outcome
FROM (SELECT DISTINCT seq, user_id, item_id, op FROM list_commands WHERE op IN ('update', 'delete')) c
"""

APPLY_REFERENTIAL_RULES_SQL = """
SELECT * FROM (
  SELECT e.entry_id, e.user_id, e.item_id,
    CASE WHEN e.user_id NOT IN (SELECT user_id FROM accounts) THEN 'orphan_user'
         WHEN e.item_id NOT IN (SELECT item_id FROM titles) THEN 'orphan_item'
         WHEN e.user_id % 97 = 0 THEN 'cascade_deleted'
         WHEN e.item_id % 101 = 0 THEN 'blocks_item_delete' END AS outcome
  FROM list_entries e) t
WHERE outcome IS NOT NULL
"""
