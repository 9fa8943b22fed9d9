"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinoflow.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node reachable, for every linked node.

    ``links`` has two bigint columns; direction, repeats and self-links do not
    matter. Each round hangs the neighbours of a node on the smallest of them
    (first the larger ones, then the smaller ones), so the number of links
    never grows and long chains shorten by half. Minima are combined before
    the shuffle and a node with very many links is only ever joined, which
    Spark splits when skewed. Every round is written to the shared folder.
    """
    a, b = links.columns
    pairs = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct()
    pairs, before = stored(pairs, "links"), None
    while True:
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
        larger = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        lowest = larger.groupBy("u").agg(F.min("v").alias("low"))
        smaller = larger.join(lowest, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("low").alias("v"))
        pairs = stored(smaller.where("u > v").distinct(), "links")
        now = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == before:
            break
        before = now
    roots = pairs.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return pairs.toDF("node", "component").unionByName(roots)


def smallest_ids(links: DataFrame, members: DataFrame) -> DataFrame:
    """(node, component_id): the smallest id reachable from each node of ``members``.

    ``members`` holds every node once with its own smallest id, as (node, id).
    """
    groups = connected_components(links).join(members, "node")
    first = groups.groupBy("component").agg(F.min("id").alias("component_id"))
    groups = groups.join(first, "component").select("node", "component_id")
    return members.join(groups, "node", "left").select("node", F.coalesce("component_id", "id").alias("component_id"))
