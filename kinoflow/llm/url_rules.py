"""URL filtering by association rules between parts of addresses and a verdict.

Frequent combinations of address parts are mined with FP-growth from URLs whose
verdict is known. Rules that are frequent and reliable enough judge the rest.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinoflow.llm.storage import stored

VERDICTS = ("allow", "block")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"(?s)^.*?://", ""))
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def parts(host: Column, path: Column) -> Column:
    """Distinct marks of an address: names in the host, its ending, words of the path."""
    names = F.filter(F.split(host, r"[.\-]"), lambda x: x != "")
    words = F.filter(F.split(F.lower(path), r"[^\p{L}]+"), lambda x: x != "")
    ending = F.array(F.concat(F.lit("ending "), F.substring_index(host, ".", -1)))
    named = F.transform(names, lambda x: F.concat(F.lit("host "), x))
    return F.array_distinct(F.concat(ending, named, F.transform(words, lambda x: F.concat(F.lit("path "), x))))


def fixed_rule(host: Column, path: Column, rules: tuple[tuple[str, str, str], ...]) -> Column:
    """(rule, verdict) of the longest of (verdict, host, path) that fits, else null.

    A rule fits its host and all subdomains when the path starts with the
    rule's path.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, domain, start in sorted(rules, key=lambda rule: len(rule[1] + rule[2])):
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(start)
        one = F.struct(F.lit(domain + start).alias("rule"), F.lit(verdict).alias("verdict"))
        found = F.when(fits, one).otherwise(found)
    return found


def _frequent_groups(labelled: DataFrame, least_rows: float) -> DataFrame:
    """(n, items): frequent parts, those that always occur together in one row.

    Such parts occur in the same rows, so the sums of their rows' hashes are
    equal. A group is never larger than an address.
    """
    places = labelled.select(F.explode("items").alias("item"), F.xxhash64("items").cast("decimal(20,0)").alias("mark"))
    seen = places.groupBy("item").agg(F.count("*").alias("n"), F.sum("mark").alias("mark")).where(F.col("n") >= least_rows)
    return seen.groupBy("n", "mark").agg(F.sort_array(F.collect_list("item")).alias("items")).drop("mark")


def _without_redundant(rules: DataFrame) -> DataFrame:
    """The rules that are more reliable than each of themselves with one part less."""
    shorter = rules.select("items", "verdict", "confidence", F.explode("items").alias("item"))
    shorter = shorter.withColumn("fewer", F.array_remove("items", F.col("item")))
    known = rules.select(F.col("items").alias("fewer"), "verdict", F.col("confidence").alias("reached"))
    beaten = shorter.join(known, ["fewer", "verdict"]).where("reached >= confidence").select("items", "verdict")
    return rules.join(beaten, ["items", "verdict"], "left_anti")


def mine_rules(
    labelled: DataFrame, least_support: float = 0.002, least_confidence: float = 0.6, most_parts: int = 12
) -> DataFrame:
    """(items, verdict, confidence, support) from rows of (items, verdict).

    Kept are combinations of parts that occur with a verdict in at least
    ``least_support`` of the rows and have it in at least ``least_confidence``
    of theirs, unless leaving out a part loses no confidence.

    Parts that always occur together are mined as one. Of the frequent parts
    that remain in an address, rules combine the ``most_parts`` most common; so
    an address adds at most 2**most_parts combinations, however long it is.
    """
    groups = stored(_frequent_groups(labelled, least_support * labelled.count()), "url-parts")
    first = F.element_at("items", 1)
    by_use = F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("n"), first.alias("item"))))
    mined = F.slice(F.array_intersect(groups.agg(by_use["item"]).scalar(), F.col("items")), 1, most_parts)
    marked = labelled.select(F.array_append(mined, F.concat(F.lit("="), "verdict")).alias("items"))
    rules = FPGrowth(minSupport=least_support, minConfidence=least_confidence).fit(marked).associationRules
    verdict = F.element_at("consequent", 1)
    rules = rules.where(verdict.isin(*(f"={v}" for v in VERDICTS))).select(
        F.sort_array("antecedent").alias("items"), F.substring(verdict, 2, 10).alias("verdict"), "confidence", "support"
    )
    rules = _without_redundant(stored(rules, "all-url-rules"))
    parts = rules.withColumn("item", F.explode("items")).join(groups.select(first.alias("item"), F.col("items").alias("together")), "item")
    whole = F.sort_array(F.flatten(F.collect_list("together"))).alias("whole")
    return parts.groupBy("items", "verdict", "confidence", "support").agg(whole).select(
        F.col("whole").alias("items"), "verdict", "confidence", "support"
    )


def apply_rules(urls: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """(url, verdict) for rows of (url, items) with distinct urls.

    Each rule stands in an inverted index under its rarest part, so an address
    only meets rules of which it has that part. Of the rules whose parts it
    all has, the most reliable decides, then the longest; without any,
    ``otherwise``.
    """
    used = rules.select(F.explode("items").alias("item"), "support").groupBy("item").agg(F.max("support").alias("seen"))
    entries = rules.select("*", F.explode("items").alias("item")).join(used, "item")
    index = entries.groupBy("items", "verdict", "confidence", "support").agg(F.min_by("item", F.struct("seen", "item")).alias("item"))
    index = index.withColumnRenamed("items", "needed")
    met = urls.select("url", "items", F.explode("items").alias("item")).join(index, "item")
    met = met.where(F.size(F.array_except("needed", "items")) == 0)
    best = met.groupBy("url").agg(F.max_by("verdict", F.struct("confidence", F.size("needed"), "support", "verdict")).alias("found"))
    return urls.select("url").join(best, "url", "left").select("url", F.coalesce("found", F.lit(otherwise)).alias("verdict"))
