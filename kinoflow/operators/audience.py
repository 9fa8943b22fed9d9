"""Approximate audiences: distinct users who listed or viewed each item."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HyperLogLog++ relative standard deviation. At 0.01 the estimate is within 5%
# of the true count for well over 95% of items (5% is about four standard
# deviations at precision 14).
AUDIENCE_RSD = 0.01
# Items with at most this many distinct users are counted exactly.
EXACT_LIMIT = 100
# Sketch estimates at or below this go through the exact count; with a 1%
# standard deviation no true count above EXACT_LIMIT estimates this low.
EXACT_CANDIDATE_LIMIT = 150


def item_audience(entries: DataFrame, actions: DataFrame) -> DataFrame:
    """Per item: an approximate count of distinct users who listed or viewed it,
    and the exact number of list entries.

    Both sources are reduced to (item, user) rows and combined with one grouped
    aggregate; ``approx_count_distinct`` keeps a fixed-size sketch per item, so
    a hugely popular item never needs its user set in one place. Small
    audiences are counted exactly: only items whose estimate is small go
    through a distinct (item, user) count, so the large, expensive items never
    pay for an exact distinct.
    """
    listed = entries.select("item_id", "user_id", F.lit(1).alias("_listed"))
    viewed = actions.where(
        F.col("action").isin("view", "log", "subscribe") & F.col("item_id").isNotNull()
    ).select("item_id", "user_id", F.lit(0).alias("_listed"))
    touches = listed.unionByName(viewed)
    per_item = touches.groupBy("item_id").agg(
        F.approx_count_distinct("user_id", AUDIENCE_RSD).alias("_approx"),
        F.sum("_listed").alias("listed"),
    )
    small = per_item.where(F.col("_approx") <= EXACT_CANDIDATE_LIMIT).select("item_id")
    exact = (
        touches.join(small, "item_id", "left_semi")
        .select("item_id", "user_id").distinct()
        .groupBy("item_id").agg(F.count("*").alias("_exact"))
    )
    out = per_item.join(exact, "item_id", "left")
    audience = F.when(F.col("_exact").isNotNull(), F.col("_exact")).otherwise(F.col("_approx"))
    return out.select("item_id", audience.cast("double").alias("audience"), F.col("listed").cast("bigint"))
