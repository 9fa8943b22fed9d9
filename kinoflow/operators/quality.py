"""Data-quality rules evaluated as Spark aggregates.

A suite is a list of ``Rule`` objects. ``run_suite`` evaluates every rule for
every batch (group) in **one** grouped aggregate, plus one extra aggregate for
uniqueness rules, and returns one row per (batch, rule):

``rule, column_name, element_count, missing_count, unexpected_count,
unexpected_percent, success``.

A value rule passes when the share of conforming non-null values is at least
``mostly``; with no non-null values it passes. Not-null rules measure over all
rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    name: str
    kind: str  # exists | not_null | between | in_set | unique | length | row_count
    column: str | None = None
    mostly: float = 1.0
    low: Any = None
    high: Any = None
    values: tuple = field(default_factory=tuple)


def catalog_suite(top_year: Column) -> list[Rule]:
    """The saved 13-rule suite for cleaned catalog batches.

    ``top_year`` is the latest acceptable release year, ``year(as_of) + 5``.
    """
    statuses = ("Finished Airing", "Currently Airing", "Not yet aired", "Cancelled", "Hiatus", "Unknown")
    seasons = ("spring", "summer", "fall", "winter")
    return [
        Rule("item_id_exists", "exists", "item_id"),
        Rule("title_exists", "exists", "title"),
        Rule("item_id_not_null", "not_null", "item_id", 1.0),
        Rule("title_not_null", "not_null", "title", 1.0),
        Rule("score_between", "between", "score", 0.95, 0, 10),
        Rule("year_between", "between", "year", 0.9, 1900, top_year),
        Rule("episodes_between", "between", "episodes", 0.9, 0, 10000),
        Rule("members_min", "between", "members", 0.9, 0, None),
        Rule("status_in_set", "in_set", "status", 0.95, values=statuses),
        Rule("season_in_set", "in_set", "season", 0.8, values=seasons),
        Rule("item_id_unique", "unique", "item_id", 1.0),
        Rule("title_length", "length", "title", 0.99, 1, 500),
        Rule("row_count", "row_count", None, 1.0, 1, 100000),
    ]


def _bound(x: Any) -> Column:
    return x if isinstance(x, Column) else F.lit(x)


def _violates(rule: Rule, c: Column) -> Column:
    """True for a non-null value that breaks a value rule."""
    if rule.kind == "between":
        ok = F.lit(True)
        if rule.low is not None:
            ok = ok & (c >= _bound(rule.low))
        if rule.high is not None:
            ok = ok & (c <= _bound(rule.high))
        return c.isNotNull() & ~ok
    if rule.kind == "in_set":
        return c.isNotNull() & ~c.isin(*rule.values)
    if rule.kind == "length":
        n = F.length(c)
        return c.isNotNull() & ~n.between(_bound(rule.low), _bound(rule.high))
    raise ValueError(rule.kind)


def _share_ok(conforming: Column, total: Column, mostly: float) -> Column:
    return F.when(total == 0, F.lit(True)).otherwise(
        (conforming.cast("double") / total.cast("double")) >= F.lit(mostly)
    )


def run_suite(batches: DataFrame, groups: DataFrame, key: str, rules: list[Rule]) -> DataFrame:
    """Evaluate ``rules`` on every batch of ``batches`` grouped by ``key``.

    ``groups`` lists every batch key (one row each, plus any per-batch columns
    the rules reference, such as ``as_of``); a batch with no rows still gets
    its results. Rule bounds may be columns of ``groups``.
    """
    cols = set(batches.columns)
    rows = batches.join(groups, key)
    aggs = [F.count("*").alias("__n")]
    for i, r in enumerate(rules):
        if r.column is not None and r.column in cols and r.kind not in ("exists", "row_count", "unique"):
            c = F.col(r.column)
            aggs.append(F.count_if(c.isNull()).alias(f"m{i}"))
            if r.kind != "not_null":
                aggs.append(F.count_if(_violates(r, c)).alias(f"u{i}"))
        elif r.kind == "unique" and r.column in cols:
            aggs.append(F.count_if(F.col(r.column).isNull()).alias(f"m{i}"))
    sums = rows.groupBy(key).agg(*aggs)
    per_group = groups.join(sums, key, "left").na.fill(0, [c for c in sums.columns if c != key])

    for i, r in enumerate(rules):
        if r.kind == "unique" and r.column in cols:
            dup = (
                batches.where(F.col(r.column).isNotNull())
                .groupBy(key, r.column).count()
                .groupBy(key).agg(F.sum(F.when(F.col("count") > 1, F.col("count")).otherwise(0)).alias(f"u{i}"))
            )
            per_group = per_group.join(dup, key, "left").withColumn(f"u{i}", F.coalesce(F.col(f"u{i}"), F.lit(0)))

    n = F.col("__n")
    results = []
    for i, r in enumerate(rules):
        name, colname = F.lit(r.name), F.lit(r.column).cast("string")
        null_long = F.lit(None).cast("bigint")
        null_double = F.lit(None).cast("double")
        if r.kind == "exists":
            ok = F.lit(r.column in cols)
            results.append((name, colname, n, null_long, null_long, null_double, ok))
        elif r.kind == "row_count":
            ok = n.between(_bound(r.low), _bound(r.high))
            results.append((name, colname, n, null_long, null_long, null_double, ok))
        elif r.column not in cols:
            results.append((name, colname, n, null_long, null_long, null_double, F.lit(False)))
        elif r.kind == "not_null":
            m = F.col(f"m{i}")
            pct = F.when(n > 0, m * F.lit(100.0) / n)
            results.append((name, colname, n, m, m, pct, _share_ok(n - m, n, r.mostly)))
        else:
            m, u = F.col(f"m{i}"), F.col(f"u{i}")
            nonnull = n - m
            pct = F.when(nonnull > 0, u * F.lit(100.0) / nonnull)
            results.append((name, colname, n, m, u, pct, _share_ok(nonnull - u, nonnull, r.mostly)))

    fields = ["rule", "column_name", "element_count", "missing_count", "unexpected_count",
              "unexpected_percent", "success"]
    structs = F.array(*[
        F.struct(*[v.alias(f) for v, f in zip(vals, fields)]) for vals in results
    ])
    return per_group.select(key, F.inline(structs))


def summarize_suite(results: DataFrame, key: str) -> DataFrame:
    """Per batch: total, passed and failed rules, percent passed, overall success and
    the failed rule names sorted."""
    return results.groupBy(key).agg(
        F.count("*").alias("total_rules"),
        F.count_if("success").alias("passed_rules"),
        F.count_if(~F.col("success")).alias("failed_rules"),
        (F.count_if("success") * F.lit(100.0) / F.count("*")).alias("success_percent"),
        F.bool_and("success").alias("success"),
        F.array_sort(F.collect_list(F.when(~F.col("success"), F.col("rule")))).alias("failed_list"),
    )


def quality_gate(summary: DataFrame, threshold: float = 80.0) -> DataFrame:
    """PASS when every rule passed, WARN at or above ``threshold`` percent, else FAIL."""
    verdict = (
        F.when(F.col("success"), F.lit("PASS"))
        .when(F.col("success_percent") >= F.lit(threshold), F.lit("WARN"))
        .otherwise(F.lit("FAIL"))
    )
    return summary.withColumn("verdict", verdict).withColumn("load", F.col("verdict") != "FAIL")
