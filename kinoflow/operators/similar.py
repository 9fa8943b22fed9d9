"""Titles that are liked by the same users."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The pairs that are counted in one group are about as many as a list of this many titles has.
BLOCK_TITLES = 1500
#: Titles are dealt into so many parts at least, and at most; every entry is sent to each part once.
FEWEST_PARTS, MOST_PARTS = 6, 48


def shared_users(entries: DataFrame, block: int = BLOCK_TITLES) -> DataFrame:
    """(a, b, size_a, size_b, shared) for all items a < b that some user lists both.

    ``size_a`` and ``size_b`` are the items' numbers of users. Items are dealt
    into parts. Every two parts meet in one group of their own, with all users
    who list them, so a pair is counted where it is made. Only list entries
    travel, not pairs, which grow with the square of a list's length.
    """
    listed = entries.where("user_id is not null and item_id is not null").select("user_id", "item_id").distinct()
    squares = listed.groupBy("user_id").count().agg(F.sum(F.col("count") * F.col("count"))).first()[0] or 0
    parts = min(MOST_PARTS, max(FEWEST_PARTS, math.ceil(math.sqrt(squares) / block)))
    sizes = listed.groupBy("item_id").agg(F.count("*").alias("size"))
    rows = listed.join(sizes, "item_id").withColumn("part", F.pmod(F.xxhash64("item_id"), F.lit(parts)).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    low, high, title = F.least("part", "other"), F.greatest("part", "other"), F.struct("item_id", "size")
    rows = rows.select("user_id", "part", low.alias("low"), high.alias("high"), title.alias("title"))
    # What follows groups by more columns than these two and stays where it is.
    lists = rows.repartition(parts * parts, "low", "high").groupBy("low", "high", "user_id").agg(
        *(F.collect_list(F.when(F.col("part") == F.col(side), F.col("title"))).alias(f"{side}_titles") for side in ("low", "high"))
    )
    pairs = lists.select("low", "high", "high_titles", F.explode("low_titles").alias("x"))
    pairs = pairs.select("low", "high", "x", F.explode("high_titles").alias("y")).where("low < high or x.item_id < y.item_id")
    pairs = pairs.select("low", "high", *(F.col(f"{s}.{c}").alias(f"{c}_{s}") for s in "xy" for c in ("item_id", "size")))
    counts = pairs.groupBy("low", "high", "item_id_x", "size_x", "item_id_y", "size_y").agg(F.count("*").alias("shared"))
    ordered = F.col("item_id_x") < F.col("item_id_y")

    def either(first: str, second: str, name: str) -> Column:
        return F.when(ordered, F.col(first)).otherwise(F.col(second)).alias(name)

    return counts.select(
        either("item_id_x", "item_id_y", "a"), either("item_id_y", "item_id_x", "b"),
        either("size_x", "size_y", "size_a"), either("size_y", "size_x", "size_b"), "shared",
    )


def similar_items(entries: DataFrame, k: int = 5) -> DataFrame:
    """(item_id, rank, similar_item_id, shared, similarity): the ``k`` items most similar to each.

    Similarity is the share of the users listing at least one of two items who
    list both. Ties go to more shared users, then to the smaller id. Repeated
    entries count once; items that share no user with another have no rows.
    """
    pairs = shared_users(entries)
    similarity = F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared"))

    order: list[Column] = [F.col("similarity").desc(), F.col("shared").desc(), F.col("similar_item_id")]
    ways = F.array(*(F.struct(F.col(x).alias("item_id"), F.col(y).alias("similar_item_id")) for x, y in ("ab", "ba")))
    both = pairs.select(F.inline(ways), "shared", similarity.alias("similarity"))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(*order))
    return both.withColumn("rank", rank).where(F.col("rank") <= k)
