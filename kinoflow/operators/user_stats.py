"""Watch-list statistics for every user in one job.

Inputs are ``list_entries`` (one row per user and item), ``titles`` (the item
dimension) and ``accounts``. Per-user scalar results are one grouped aggregate
over the entries, left-joined from the accounts so that users with an empty
list get zeros. Ranked lists (genres, studios, years, pages) count per
(user, value) first, which combines partially before the shuffle, and then
keep the top ranks per user with a window group limit.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinoflow.functions.numbers import round_half_up
from kinoflow.functions.text import strip_unicode

STATUSES = ["COMPLETED", "WATCHING", "PLAN_TO_WATCH", "DROPPED", "ON_HOLD"]


def _zero() -> Column:
    return F.lit(0).cast("bigint")


def enrich_entries(entries: DataFrame, titles: DataFrame) -> DataFrame:
    """Entries joined to their items (many to one); entries without an item drop out."""
    t = titles.select(
        "item_id", "title", "genres", "studios", "episodes", "score", "year"
    )
    return entries.join(t, "item_id", "inner")


def _count_status(s: str) -> Column:
    return F.count_if(F.col("list_status") == s)


def for_every_user(accounts: DataFrame, per_user: DataFrame, defaults: dict[str, Column]) -> DataFrame:
    """Left-join per-user results from the accounts, filling users without rows."""
    j = accounts.select("user_id").join(per_user, "user_id", "left")
    return j.select(
        "user_id", *[F.coalesce(F.col(c), d).alias(c) for c, d in defaults.items()]
    )


def status_counts(entries: DataFrame, accounts: DataFrame) -> DataFrame:
    """List size and count per list status."""
    per = entries.groupBy("user_id").agg(
        F.count("*").alias("total"),
        *[_count_status(s).alias(s.lower()) for s in STATUSES],
    )
    cols = ["total"] + [s.lower() for s in STATUSES]
    return for_every_user(accounts, per, {c: _zero() for c in cols})


def _episodes_watched_expr() -> Column:
    return (
        F.when(F.col("list_status") == "COMPLETED", F.coalesce(F.col("episodes"), _zero()))
        .when(F.col("list_status") == "WATCHING", F.coalesce(F.col("episodes_watched"), _zero()))
        .otherwise(_zero())
    )


def watch_time_from_episodes(total: Column, minutes_per_episode: int = 24) -> list[Column]:
    minutes = total * F.lit(minutes_per_episode)
    hours = round_half_up(minutes / F.lit(60.0)).cast("bigint")
    days = round_half_up(hours / F.lit(24.0), 1)
    return [total.alias("total_episodes"), minutes.alias("watch_minutes"), hours.alias("watch_hours"),
            days.alias("watch_days")]


def watch_time(enriched: DataFrame, accounts: DataFrame, minutes_per_episode: int = 24) -> DataFrame:
    """Episodes watched (COMPLETED: the item's episodes, WATCHING: episodes seen) and
    the watch time they imply; hours are rounded first, days come from rounded hours."""
    per = enriched.groupBy("user_id").agg(F.sum(_episodes_watched_expr()).alias("total_episodes"))
    filled = for_every_user(accounts, per, {"total_episodes": _zero()})
    return filled.select("user_id", *watch_time_from_episodes(F.col("total_episodes"), minutes_per_episode))


def _rating_buckets(cuts: tuple[int, int, int]) -> list[Column]:
    r = F.col("personal_rating")
    unrated = r.isNull() | (r == 0)
    low, mid, high = cuts
    return [
        F.count_if(~unrated & (r >= high)).alias("excellent"),
        F.count_if(~unrated & (r >= mid) & (r < high)).alias("great"),
        F.count_if(~unrated & (r >= low) & (r < mid)).alias("good"),
        F.count_if(~unrated & (r < low)).alias("poor"),
        F.count_if(unrated).alias("unrated"),
    ]


def rating_histogram(entries: DataFrame, accounts: DataFrame, cuts: tuple[int, int, int] = (5, 7, 9)) -> DataFrame:
    """Personal ratings in five buckets; NULL or 0 is unrated; buckets sum to the list size."""
    per = entries.groupBy("user_id").agg(*_rating_buckets(cuts))
    return for_every_user(accounts, per, {c: _zero() for c in ["excellent", "great", "good", "poor", "unrated"]})


_DEC = "decimal(30,12)"


def _rounded_mean(total: Column, n: Column) -> Column:
    """``floor(total / n * 10 + 0.5) / 10`` in exact decimals; 0 when ``n`` is 0."""
    mean = F.try_divide(total.cast("decimal(38,12)"), n.cast("decimal(20,0)"))
    return F.coalesce((F.floor(mean * 10 + F.lit(0.5)) / 10).cast("double"), F.lit(0.0))


def _average_aggs() -> list[Column]:
    r = F.col("personal_rating")
    rated = r.isNotNull() & (r != 0)
    return [
        F.sum(F.coalesce(F.col("score"), F.lit(0.0)).cast(_DEC)).alias("_score_sum"),
        F.count("*").alias("_n"),
        F.sum(F.when(rated, r).cast(_DEC)).alias("_rating_sum"),
        F.count_if(rated).alias("_rated"),
    ]


def _average_columns() -> list[Column]:
    return [
        _rounded_mean(F.coalesce(F.col("_score_sum"), F.lit(0)), F.coalesce(F.col("_n"), _zero())).alias("average_score"),
        _rounded_mean(F.coalesce(F.col("_rating_sum"), F.lit(0)), F.coalesce(F.col("_rated"), _zero())).alias("personal_average"),
    ]


def average_ratings(enriched: DataFrame, accounts: DataFrame) -> DataFrame:
    """Mean community score (NULL counts as 0) and mean personal rating (NULL and 0
    skipped), to one decimal, 0 when empty. Sums are exact decimals."""
    per = enriched.groupBy("user_id").agg(*_average_aggs())
    j = accounts.select("user_id").join(per, "user_id", "left")
    return j.select("user_id", *_average_columns())


def _percent(part: Column, whole: Column) -> Column:
    return F.coalesce(
        round_half_up(F.try_divide(part.cast("double"), whole.cast("double")) * F.lit(100.0)).cast("bigint"),
        _zero(),
    )


def completion_rates(entries: DataFrame, accounts: DataFrame) -> DataFrame:
    """Completed and dropped shares of all entries, as whole percents."""
    per = entries.groupBy("user_id").agg(
        F.count("*").alias("n"), _count_status("COMPLETED").alias("c"), _count_status("DROPPED").alias("d")
    )
    j = accounts.select("user_id").join(per, "user_id", "left")
    return j.select(
        "user_id", _percent(F.col("c"), F.col("n")).alias("completion_rate"),
        _percent(F.col("d"), F.col("n")).alias("drop_rate"),
    )


def last_months(as_of: dt.date, months: int = 12) -> list[dt.date]:
    """First days of the ``months`` calendar months ending with the month of ``as_of``."""
    out = []
    y, m = as_of.year, as_of.month
    for _ in range(months):
        out.append(dt.date(y, m, 1))
        m -= 1
        if m == 0:
            y, m = y - 1, 12
    return list(reversed(out))


def monthly_activity(entries: DataFrame, accounts: DataFrame, as_of: dt.date, months: int = 12) -> DataFrame:
    """Entries updated per calendar month over the last ``months`` months, zero-filled.

    Every account gets one row per month from a fixed month list (a generator,
    not a join); the counts come from one grouped aggregate of the entries in
    that range.
    """
    month_list = last_months(as_of, months)
    first, after = month_list[0], (dt.date(as_of.year + (as_of.month == 12), as_of.month % 12 + 1, 1))
    counts = (
        entries.where(
            (F.col("updated_at") >= F.lit(first).cast("timestamp"))
            & (F.col("updated_at") < F.lit(after).cast("timestamp"))
        )
        .groupBy("user_id", F.to_date(F.date_trunc("month", "updated_at")).alias("month"))
        .agg(F.count("*").alias("count"))
    )
    grid = accounts.select(
        "user_id",
        F.posexplode(F.array(*[F.lit(m) for m in month_list])).alias("i", "month"),
    ).select("user_id", (F.col("i") + 1).cast("int").alias("month_index"), "month")
    return grid.join(counts, ["user_id", "month"], "left").select(
        "user_id", "month_index", "month",
        F.date_format("month", "MMM yyyy").alias("label"),
        F.coalesce(F.col("count"), _zero()).alias("count"),
    )


def dashboard_metrics(enriched: DataFrame, accounts: DataFrame) -> DataFrame:
    """Completed episodes, dropped count and a completion rate whose denominator
    leaves out ON_HOLD and unknown statuses."""
    s = F.col("list_status")
    per = enriched.groupBy("user_id").agg(
        F.sum(F.when(s == "COMPLETED", F.coalesce(F.col("episodes"), _zero())).otherwise(_zero())).alias("completed_episodes"),
        F.count_if(s == "DROPPED").alias("dropped"),
        F.count_if(s == "COMPLETED").alias("_c"),
        F.count_if(s.isin("COMPLETED", "DROPPED", "WATCHING", "PLAN_TO_WATCH")).alias("_den"),
    )
    j = accounts.select("user_id").join(per, "user_id", "left")
    return j.select(
        "user_id",
        F.coalesce(F.col("completed_episodes"), _zero()).alias("completed_episodes"),
        F.coalesce(F.col("dropped"), _zero()).alias("dropped"),
        _percent(F.col("_c"), F.col("_den")).alias("completion_rate"),
    )


def value_counts(enriched: DataFrame, array_col: str, out_col: str) -> DataFrame:
    """Per (user, element of ``array_col``): how many entries hold it (repeats count)."""
    return (
        enriched.select("user_id", F.explode(array_col).alias(out_col))
        .where(F.col(out_col).isNotNull())
        .groupBy("user_id", out_col)
        .agg(F.count("*").alias("count"))
    )


def active_genre_counts(enriched: DataFrame) -> DataFrame:
    """Genre counts over entries being watched, completed or planned."""
    active = enriched.where(F.col("list_status").isin("WATCHING", "COMPLETED", "PLAN_TO_WATCH"))
    return value_counts(active, "genres", "genre")


def top_k(counts: DataFrame, value_col: str, order: list[Column], k: int) -> DataFrame:
    """Rank values per user by ``order`` and keep ranks 1..k (a window group limit)."""
    w = Window.partitionBy("user_id").orderBy(*order)
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def top_genres(enriched: DataFrame, k: int = 10) -> DataFrame:
    """Each user's most frequent genres, ties by name."""
    c = value_counts(enriched, "genres", "genre")
    return top_k(c, "genre", [F.col("count").desc(), F.col("genre").asc()], k)


def top_studios(enriched: DataFrame, k: int = 5) -> DataFrame:
    """Each user's most frequent studios, ties by name."""
    c = value_counts(enriched, "studios", "studio")
    return top_k(c, "studio", [F.col("count").desc(), F.col("studio").asc()], k)


def year_distribution(enriched: DataFrame, k: int = 10) -> DataFrame:
    """Entry counts for the ``k`` latest release years on each list."""
    c = (
        enriched.where(F.col("year").isNotNull() & (F.col("year") != 0))
        .groupBy("user_id", "year").agg(F.count("*").alias("count"))
    )
    return top_k(c, "year", [F.col("year").desc()], k)


def engagement_tiers(entries: DataFrame, accounts: DataFrame) -> DataFrame:
    """Mood tier from the number of items being watched."""
    per = entries.groupBy("user_id").agg(_count_status("WATCHING").alias("watching"))
    filled = for_every_user(accounts, per, {"watching": _zero()})
    w = F.col("watching")
    tier = (
        F.when(w <= 0, F.lit("bored")).when(w == 1, F.lit("happy")).when(w == 2, F.lit("excited"))
        .otherwise(F.lit("super-excited"))
    )
    return filled.withColumn("tier", tier)


def _score_text(score: Column) -> Column:
    """Shortest decimal form of a score (8.5, 8, 7.25); 'N/A' for NULL or 0."""
    text = F.regexp_replace(score.cast("string"), r"\.0$", "")
    return F.when(score.isNull() | (score == 0), F.lit("N/A")).otherwise(text)


def taste_profiles(enriched: DataFrame) -> DataFrame:
    """One text per user: 'TITLE (GENRES) - Rating: SCORE' for each entry, by item id,
    joined with ', '."""
    entry_text = F.concat(
        F.coalesce(F.col("title"), F.lit("")),
        F.lit(" ("), F.array_join(F.col("genres"), ","), F.lit(") - Rating: "),
        _score_text(F.col("score")),
    )
    per = enriched.groupBy("user_id").agg(
        F.array_sort(F.collect_list(F.struct(F.col("item_id"), entry_text.alias("t")))).alias("parts")
    )
    return per.select("user_id", F.array_join(F.transform("parts", lambda p: p["t"]), ", ").alias("profile"))


def list_page(enriched: DataFrame, status: str | None = None, page: int = 1, limit: int = 20) -> DataFrame:
    """One page of every user's list, newest update first, with totals and page count.

    Totals come from their own aggregate, and the page from a per-user window
    limited to the page's last position.
    """
    rows = enriched if status is None else enriched.where(F.col("list_status") == F.lit(status))
    totals = rows.groupBy("user_id").agg(F.count("*").alias("total"))
    w = Window.partitionBy("user_id").orderBy(F.col("updated_at").desc(), F.col("item_id").asc())
    lo, hi = (page - 1) * limit + 1, page * limit
    ranked = rows.withColumn("position", F.row_number().over(w)).where(F.col("position") <= hi)
    return (
        ranked.where(F.col("position") >= lo)
        .join(totals, "user_id")
        .withColumn("total_pages", F.ceil(F.col("total") / F.lit(float(limit))).cast("bigint"))
    )


def annotate_membership(pairs: DataFrame, entries: DataFrame) -> DataFrame:
    """Whether each (user, item) pair is on the user's list, and in which status."""
    e = entries.select("user_id", "item_id", "list_status", F.lit(True).alias("_hit"))
    return pairs.join(e, ["user_id", "item_id"], "left").select(
        "user_id", "item_id", F.coalesce(F.col("_hit"), F.lit(False)).alias("in_list"), "list_status"
    )


def recent_searches(actions: DataFrame, k: int = 5) -> DataFrame:
    """Each user's ``k`` most recent distinct search texts; a repeat moves to the front.

    Texts are kept untrimmed and case-sensitive; blank texts are skipped.
    """
    searches = actions.where(
        (F.col("action") == "search") & F.col("query_text").isNotNull()
        & (strip_unicode(F.col("query_text")) != "")
    )
    latest = searches.groupBy("user_id", "query_text").agg(
        F.max(F.struct("ts", "action_id")).alias("m")
    ).select("user_id", "query_text", F.col("m.ts").alias("last_ts"), F.col("m.action_id").alias("_aid"))
    w = Window.partitionBy("user_id").orderBy(F.col("last_ts").desc(), F.col("_aid").desc())
    return latest.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def _ranked_array(rows: DataFrame, fields: list[str], order: str, name: str, desc: bool = False) -> DataFrame:
    """Per user, an array of ``fields`` structs ordered by ``order`` (at most k, already limited)."""
    key = F.col(order)
    packed = F.struct((-key if desc else key).alias("_o"), *[F.col(f) for f in fields])
    agg = rows.groupBy("user_id").agg(F.array_sort(F.collect_list(packed)).alias("_a"))
    return agg.select(
        "user_id",
        F.transform("_a", lambda s: F.struct(*[s[f].alias(f) for f in fields])).alias(name),
    )


def user_stats_report(entries: DataFrame, titles: DataFrame, accounts: DataFrame, as_of: dt.date) -> DataFrame:
    """The full statistics report: one nested row per account.

    Scalars are one aggregate over the enriched entries plus one over the raw
    entries; each list is ranked and limited per user before it is gathered,
    so no array grows beyond its limit.
    """
    enriched = enrich_entries(entries, titles)
    raw = entries.groupBy("user_id").agg(
        F.count("*").alias("total"),
        *[_count_status(s).alias(s.lower()) for s in STATUSES],
        *_rating_buckets((5, 7, 9)),
    )
    rich = enriched.groupBy("user_id").agg(
        F.sum(_episodes_watched_expr()).alias("total_episodes"), *_average_aggs()
    )
    genres = _ranked_array(top_genres(enriched, 10), ["genre", "count"], "rank", "top_genres")
    studios = _ranked_array(top_studios(enriched, 5), ["studio", "count"], "rank", "top_studios")
    years = _ranked_array(year_distribution(enriched, 10), ["year", "count"], "year", "year_distribution", desc=True)
    months = _ranked_array(monthly_activity(entries, accounts, as_of), ["label", "count"], "month_index", "monthly_activity")

    j = (
        accounts.select("user_id")
        .join(raw, "user_id", "left").join(rich, "user_id", "left")
        .join(genres, "user_id", "left").join(studios, "user_id", "left")
        .join(years, "user_id", "left").join(months, "user_id", "left")
    )

    def z(c: str) -> Column:
        return F.coalesce(F.col(c), _zero()).alias(c)

    def empty(c: str, t: str) -> Column:
        return F.coalesce(F.col(c), F.array().cast(t)).alias(c)

    total_episodes = F.coalesce(F.col("total_episodes"), _zero())
    return j.select(
        "user_id", z("total"), *[z(s.lower()) for s in STATUSES],
        *watch_time_from_episodes(total_episodes),
        empty("top_genres", "array<struct<genre:string,count:bigint>>"),
        z("excellent"), z("great"), z("good"), z("poor"), z("unrated"),
        *reversed(_average_columns()),
        empty("year_distribution", "array<struct<year:bigint,count:bigint>>"),
        empty("monthly_activity", "array<struct<label:string,count:bigint>>"),
        empty("top_studios", "array<struct<studio:string,count:bigint>>"),
        _percent(F.col("completed"), F.col("total")).alias("completion_rate"),
        _percent(F.col("dropped"), F.col("total")).alias("drop_rate"),
    )
