"""Catalog search: facet predicates, title search, ranked pages and shelves.

Facet predicates are array lambdas over the genre list and plain range tests;
Catalyst evaluates them right after the scan. Pages of the ranked list are
top-k reads (``TakeOrderedAndProject``), never a full sort of the catalog into
one partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinoflow.functions.text import split_terms, strip_unicode


def all_genres_match(genres: Column, terms: list[str]) -> Column:
    """Every term is a case-insensitive substring of some genre."""
    cond = F.lit(True)
    for t in terms:
        cond = cond & F.coalesce(
            F.exists(genres, lambda g: F.contains(F.lower(g), F.lit(t.lower()))), F.lit(False)
        )
    return cond


def filter_all_genres(items: DataFrame, terms: str) -> DataFrame:
    return items.where(all_genres_match(F.col("genres"), split_terms(terms)))


def year_in_range(year: Column, start: int | None, end: int | None) -> Column:
    cond = year.isNotNull() & (year != 0)
    if start is not None:
        cond = cond & (year >= start)
    if end is not None:
        cond = cond & (year <= end)
    return cond


def filter_year_range(items: DataFrame, start: int | None, end: int | None) -> DataFrame:
    return items.where(year_in_range(F.col("year"), start, end))


def any_status_matches(status: Column, terms: list[str]) -> Column:
    cond = F.lit(False)
    for t in terms:
        cond = cond | F.contains(F.lower(status), F.lit(t.lower()))
    return F.coalesce(cond, F.lit(False))


def filter_any_status(items: DataFrame, terms: str) -> DataFrame:
    return items.where(any_status_matches(F.col("status"), split_terms(terms)))


def score_in_range(score: Column, low: float | None, high: float | None) -> Column:
    cond = score.isNotNull() & (score != 0) & ~F.isnan(score)
    if low is not None:
        cond = cond & (score >= low)
    if high is not None:
        cond = cond & (score <= high)
    return cond


def filter_score_range(items: DataFrame, low: float | None, high: float | None) -> DataFrame:
    return items.where(score_in_range(F.col("score"), low, high))


def with_scalars(rows: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row.

    ``one_row`` is a global aggregate, so it holds exactly one row; it is
    broadcast and the attach is a per-row append, not a pairing of two tables.
    """
    return rows.crossJoin(F.broadcast(one_row))


def rank_order() -> list[Column]:
    return [F.col("rank").asc_nulls_last(), F.col("item_id").asc()]


def page_of(rows: DataFrame, order: list[Column], page: int, limit: int) -> DataFrame:
    """Rows at 1-based positions ``(page-1)*limit+1 .. page*limit`` of ``order``.

    Only the first ``page*limit`` rows are taken (a top-k), then numbered.
    """
    hi = page * limit
    top = rows.orderBy(*order).limit(hi)
    numbered = top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.where(F.col("position") > (page - 1) * limit)


def search_titles(catalog: DataFrame, text: str, page: int = 1, limit: int = 25) -> DataFrame:
    """A page of items whose title or English title contains ``text`` (any case), by id."""
    needle = F.lit(text.lower())
    hits = catalog.where(
        F.coalesce(F.contains(F.lower("title"), needle), F.lit(False))
        | F.coalesce(F.contains(F.lower("title_english"), needle), F.lit(False))
    )
    total = hits.agg(F.count("*").alias("total_matches"))
    return with_scalars(page_of(hits, [F.col("item_id").asc()], page, limit), total)


def ranked_page(catalog: DataFrame, page: int = 3, limit: int = 25) -> DataFrame:
    """One page of the ranked catalog; ``has_next`` when rows follow the page."""
    hi = page * limit
    more = catalog.orderBy(*rank_order()).limit(hi + 1)
    numbered = more.withColumn("position", F.row_number().over(Window.orderBy(*rank_order())).cast("int"))
    has_next = numbered.agg((F.max("position") > hi).alias("has_next"))
    return with_scalars(numbered.where(F.col("position").between((page - 1) * limit + 1, hi)), has_next)


def faceted_search(
    catalog: DataFrame,
    genres: str | None,
    year_start: int | None,
    year_end: int | None,
    status: str | None,
    score_low: float | None,
    score_high: float | None,
    page: int = 1,
    limit: int = 25,
    start_page: int = 1,
    batch_pages: int = 4,
    page_size: int = 25,
) -> DataFrame:
    """A batch of ``batch_pages`` ranked pages filtered by the facets, first row per
    item, with the next cursor, a has-next flag and the batch's match count."""
    first = (start_page - 1) * page_size + 1
    last = (start_page + batch_pages - 1) * page_size
    ranked = catalog.orderBy(*rank_order()).limit(last + 1)
    ranked = ranked.withColumn("_pos", F.row_number().over(Window.orderBy(*rank_order())))
    source_more = ranked.agg((F.max("_pos") > last).alias("_more"))
    batch = ranked.where(F.col("_pos").between(first, last))
    cond = F.lit(True)
    if genres:
        cond = cond & all_genres_match(F.col("genres"), split_terms(genres))
    if year_start is not None or year_end is not None:
        cond = cond & year_in_range(F.col("year"), year_start, year_end)
    if status:
        cond = cond & any_status_matches(F.col("status"), split_terms(status))
    if score_low is not None or score_high is not None:
        cond = cond & score_in_range(F.col("score"), score_low, score_high)
    matched = batch.where(cond)
    w_item = Window.partitionBy("item_id").orderBy("_pos")
    deduped = matched.withColumn("_k", F.row_number().over(w_item)).where("_k = 1")
    ordered = deduped.withColumn("position", F.row_number().over(Window.orderBy("_pos")).cast("int"))
    if page == 1:
        ordered = ordered.where(F.col("position") <= limit)
    stats = with_scalars(
        with_scalars(matched.agg(F.count("*").alias("match_count")), source_more),
        ordered.agg(F.count("*").alias("_returned")),
    )
    return with_scalars(ordered, stats).select(
        "*",
        F.lit(start_page + batch_pages).cast("int").alias("next_cursor"),
        (F.col("_more") | (F.col("_returned") >= limit)).alias("has_next"),
    )


def recent_with_backfill(
    catalog: DataFrame, current_year: int, years: int = 5, minimum: int = 15, k: int = 20, pool: int = 20
) -> DataFrame:
    """Recent items from the top of the ranking, topped up in rank order when fewer
    than ``minimum`` remain."""
    top = catalog.orderBy(*rank_order()).limit(pool)
    top = top.withColumn("_p", F.row_number().over(Window.orderBy(*rank_order())))
    recent_cond = F.col("year").isNotNull() & (F.col("year") != 0) & (F.col("year") >= current_year - years)
    tagged = top.withColumn("_recent", recent_cond)
    w = Window.orderBy(F.col("_recent").desc(), F.col("_p"))
    n_recent = tagged.agg(F.count_if("_recent").alias("_n"))
    out = with_scalars(tagged, n_recent).where(F.col("_recent") | (F.col("_n") < minimum))
    out = out.withColumn("position", F.row_number().over(w).cast("int")).where(F.col("position") <= k)
    return out.withColumn("tier", F.when(F.col("_recent"), F.lit("recent")).otherwise(F.lit("backfill")))


def sample_ranked(catalog: DataFrame, users: DataFrame, seed: int = 42, pool: int = 200) -> DataFrame:
    """One pseudo-random item of the ``pool`` best-ranked for every user.

    The pool is a fixed-size top-k, so broadcasting it is bounded by ``pool``.
    A seeded hash of the user picks a pool position: repeatable for the same
    seed and data, and uniform over the pool.
    """
    top = catalog.orderBy(*rank_order()).limit(pool)
    numbered = top.withColumn("_slot", (F.row_number().over(Window.orderBy(*rank_order())) - 1).cast("long"))
    size = numbered.agg(F.count("*").alias("_size"))
    picks = with_scalars(users.select("user_id"), size).withColumn(
        "_slot", F.pmod(F.xxhash64(F.lit(seed), F.col("user_id")), F.col("_size"))
    )
    return picks.join(F.broadcast(numbered.select("_slot", "item_id")), "_slot").select("user_id", "item_id")


GRAM = 3


def _grams(text: Column, n: Column | int) -> Column:
    """All runs of ``n`` characters of the text; none when it is shorter."""
    last = F.length(text) - n + 1
    runs = F.transform(F.sequence(F.lit(1), last), lambda i: F.substring(text, i, F.lit(n) if isinstance(n, int) else n))
    return F.when(last > 0, runs).otherwise(F.array().cast("array<string>"))


def search_demand(actions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per searched text: searches, users, the latest search and the titles it finds.

    Case and outer white space don't matter; a title matches when it contains
    the text. Titles are indexed by their runs of up to ``GRAM`` characters,
    and a text only meets the titles that share its rarest run.
    """
    text = F.lower(strip_unicode(F.col("query_text")))
    asked = actions.where("action = 'search'").withColumn("search_text", text).where("search_text != ''")
    asked = asked.groupBy("search_text").agg(
        F.count("*").alias("searches"), F.countDistinct("user_id").alias("users"), F.max("ts").alias("last_ts")
    )
    names = [F.coalesce(F.lower(name), F.lit("")).alias(name) for name in ("title", "title_english")]
    titles = catalog.select(*names).groupBy("title", "title_english").agg(F.count("*").alias("n"))
    runs = F.array_distinct(F.concat(*(_grams(F.col(t), n) for t in ("title", "title_english") for n in range(1, GRAM + 1))))
    index = titles.select("*", F.explode(runs).alias("gram"))
    held = index.groupBy("gram").agg(F.count("*").alias("held"))
    grams = F.explode(_grams(F.col("search_text"), F.least(F.length("search_text"), F.lit(GRAM)))).alias("gram")
    rarest = asked.select("search_text", grams).join(held, "gram", "left").groupBy("search_text").agg(
        F.min_by("gram", F.struct(F.coalesce("held", F.lit(0)), "gram")).alias("gram")
    )
    found = rarest.join(index, "gram").where(
        F.contains("title", "search_text") | F.contains("title_english", "search_text")
    )
    matches = found.groupBy("search_text").agg(F.sum("n").alias("matches"))
    return asked.join(matches, "search_text", "left").select(
        "search_text", "searches", "users", F.coalesce("matches", F.lit(0)).alias("matches"), "last_ts"
    )
