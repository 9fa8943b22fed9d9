"""From landed API pages to cleaned catalog rows.

``feed_pages`` holds one row per fetched page: ``run_id, feed, page,
fetched_at, http_status, body`` where ``body`` is the JSON envelope
``{"pagination": {...}, "data": [record, ...]}``. The operators here

* scan the pages of every (run, feed) with the source's stop rules,
* archive each record as JSON,
* reject records the cleaner cannot accept, with the first failing reason,
* flatten the accepted ones into typed catalog columns, and
* keep the rows that pass the range rules.

Records travel as ``VariantType`` so that an absent field, an explicit null
and a mistyped value stay distinguishable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinoflow.functions import json as J
from kinoflow.functions.text import strip_unicode

# Placeholder synopses that mean "no synopsis" (compared case-insensitively).
SYNOPSIS_PLACEHOLDERS = ["none", "n/a", "null"]

# Releases are announced up to five years ahead; later years are typing errors.
LATEST_YEAR = 2031

NORMALIZED_COLUMNS = [
    "item_id", "title", "title_english", "genres", "score", "members", "popularity", "rank",
    "aired_from", "aired_to", "status", "episodes", "duration", "rating", "studios", "year",
    "season", "image_url", "synopsis",
]

# A JSON text that is an object starts with "{" after optional JSON white space.
_OBJECT_TEXT = r"^[ \t\n\r]*\{"


def latest_page_copies(feed_pages: DataFrame) -> DataFrame:
    """One copy per (run, feed, page): the latest ``fetched_at`` (ties by status, body)."""
    return feed_pages.groupBy("run_id", "feed", "page").agg(
        F.max(F.struct("fetched_at", "http_status", "body")).alias("p")
    ).select("run_id", "feed", "page", "p.fetched_at", "p.http_status", "p.body")


def parsed_pages(pages: DataFrame) -> DataFrame:
    """Add ``ok`` (a 200 page whose body is a JSON object), ``data`` and ``last``."""
    v = J.parse(F.col("body"))
    ok = (F.col("http_status") == 200) & F.col("body").rlike(_OBJECT_TEXT) & v.isNotNull()
    return (
        pages.withColumn("v", v)
        .withColumn("ok", F.coalesce(ok, F.lit(False)))
        .withColumn("data", F.try_variant_get("v", "$.data", "array<variant>"))
        .withColumn(
            "last",
            ~F.coalesce(F.try_variant_get("v", "$.pagination.has_next_page", "boolean"), F.lit(False)),
        )
        .drop("v")
    )


def scan_pages(feed_pages: DataFrame, max_pages: int | None = None) -> DataFrame:
    """Concatenate the pages of every (run, feed) in page order, one row per record.

    A page landed twice counts once (latest fetch). Failed pages (status not
    200, body not a JSON object) are skipped without stopping the scan. The
    scan stops before the first empty or data-less page and after the first
    page that does not announce a next page. With ``max_pages`` only pages
    numbered up to it are read.

    The cut-off pages of each (run, feed) are found by a grouped aggregate and
    joined back, so a feed with very many pages never lands in one task.
    Returns ``run_id, feed, page, pos, fetched_at, rec`` where ``rec`` is the
    record as a variant and ``pos`` its 0-based place in ``data``.
    """
    pages = feed_pages
    if max_pages is not None:
        pages = pages.where(F.col("page") <= F.lit(max_pages))
    parsed = parsed_pages(latest_page_copies(pages)).where("ok")
    empty = F.coalesce(F.size("data"), F.lit(0)) <= 0
    cuts = parsed.groupBy("run_id", "feed").agg(
        F.min(F.when(empty, F.col("page"))).alias("stop_before"),
        F.min(F.when(~empty & F.col("last"), F.col("page"))).alias("stop_after"),
    )
    kept = (
        parsed.where(~empty)
        .join(cuts, ["run_id", "feed"], "inner")
        .where(
            (F.col("stop_before").isNull() | (F.col("page") < F.col("stop_before")))
            & (F.col("stop_after").isNull() | (F.col("page") <= F.col("stop_after")))
        )
    )
    return kept.select(
        "run_id", "feed", "page", "fetched_at", F.posexplode("data").alias("pos", "rec")
    ).select("run_id", "feed", "page", F.col("pos").cast("int").alias("pos"), "fetched_at", "rec")


def scan_first_page(feed_pages: DataFrame, feed: str) -> DataFrame:
    """Records of page 1 of one feed for every run; other pages are ignored.

    A missing or failed first page yields no rows for that run.
    """
    one = feed_pages.where((F.col("feed") == F.lit(feed)) & (F.col("page") == 1))
    parsed = parsed_pages(latest_page_copies(one)).where("ok")
    return parsed.select(
        "run_id", "feed", "page", "fetched_at", F.posexplode("data").alias("pos", "rec")
    ).select("run_id", "feed", "page", F.col("pos").cast("int").alias("pos"), "fetched_at", "rec")


def run_start_times(feed_pages: DataFrame) -> DataFrame:
    """Each run's earliest ``fetched_at`` over all its pages: the run's ``as_of``."""
    return feed_pages.groupBy("run_id").agg(F.min("fetched_at").alias("as_of"))


def record_json(rec: Column) -> Column:
    return F.to_json(rec)


def land_raw(records: DataFrame, run_starts: DataFrame) -> DataFrame:
    """Archive rows: the record as JSON, its id when it is an integer or a digit
    string, the feed as source and the run's start as ingest time. Duplicates
    stay. The page's ``fetched_at`` is kept so the archive preserves fetch order."""
    mal = J.field(F.col("rec"), "$.mal_id")
    k = J.kind(mal)
    s = F.try_variant_get(mal, "$", "string")
    item_id = (
        F.when(k.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.try_variant_get(mal, "$", "bigint"))
        .when((k == "STRING") & s.rlike(r"^[0-9]+$"), s.try_cast("bigint"))
    )
    return records.join(run_starts, "run_id", "left").select(
        "run_id", "feed", "page", "pos",
        item_id.alias("item_id"),
        record_json(F.col("rec")).alias("raw_json"),
        F.col("feed").alias("source"),
        F.col("as_of").alias("ingested_at"),
        "fetched_at",
    )


_FIELDS = [
    "mal_id", "title", "title_english", "synopsis", "duration", "rating", "status", "images",
    "aired", "score", "members", "popularity", "rank", "episodes", "year", "genres", "studios",
]


def _record_fields(records: DataFrame) -> DataFrame:
    """Pull the record's top-level fields out once, as variants, with their JSON
    kinds (``_k_<field>``) computed once so later expressions reuse them."""
    r = F.col("rec")
    fields = records.select(
        "*",
        J.kind(r).alias("_kind"),
        *[J.field(r, f"$.{n}").alias(f"_{n}") for n in _FIELDS],
        J.field(r, "$.images.jpg").alias("_jpg"),
    )
    return fields.select(
        "*", *[J.kind(F.col(f"_{n}")).alias(f"_k_{n}") for n in _FIELDS + ["jpg"]]
    )


def _k(name: str) -> Column:
    return F.col(f"_k_{name}")


def _reject_reason(mal_id: Column) -> Column:
    """First failing rule for one record, NULL when it is accepted."""
    c = F.col
    mal = c("_mal_id")
    mk = _k("mal_id")
    id_zero = (mk.isin(*J.NUMERIC_KINDS) & (F.try_variant_get(mal, "$", "double") == 0)) | (
        (mk == "BOOLEAN") & ~F.coalesce(F.try_variant_get(mal, "$", "boolean"), F.lit(True))
    )
    title = J.as_string(c("_title"), _k("title"))
    bad_title = title.isNull() | (strip_unicode(title) == "")
    bad_status = (_k("status") == "VOID") | (c("_status").isNotNull() & (_k("status") != "STRING"))

    def not_object_when_present(v: Column, k: Column) -> Column:
        return v.isNotNull() & (k != "OBJECT")

    bad_images = not_object_when_present(c("_images"), _k("images")) | (
        (_k("images") == "OBJECT") & not_object_when_present(c("_jpg"), _k("jpg"))
    )

    def truthy_non_string(name: str) -> Column:
        return (_k(name) != "STRING") & J.is_truthy(c(f"_{name}"), _k(name))

    bad_field = (
        truthy_non_string("title_english")
        | truthy_non_string("synopsis")
        | truthy_non_string("duration")
        | truthy_non_string("rating")
        | (c("_aired").isNotNull() & (_k("aired") != "VOID") & (_k("aired") != "OBJECT"))
    )
    return (
        F.when(c("_kind") != "OBJECT", F.lit("not_object"))
        .when(mal_id.isNull() | id_zero, F.lit("missing_id"))
        .when(bad_title, F.lit("missing_title"))
        .when(bad_status, F.lit("bad_status"))
        .when(bad_images, F.lit("bad_images"))
        .when(bad_field, F.lit("bad_field"))
    )


def classify_records(records: DataFrame) -> DataFrame:
    """Add ``reason`` (NULL when accepted) and the variant fields used by cleaning."""
    df = _record_fields(records)
    item_id = J.as_integer(F.col("_mal_id"), _k("mal_id"))
    return df.withColumn("_item_id", item_id).withColumn(
        "reason", J.computed_once(_reject_reason(F.col("_item_id")))
    )


def reject_malformed(records: DataFrame) -> DataFrame:
    """Records the cleaner cannot accept, with the first failing reason."""
    return classify_records(records).where(F.col("reason").isNotNull())


def _optional_text(v: Column, k: Column | None = None) -> Column:
    s = J.as_string(v, k)
    return F.when(s.isNotNull() & (s != ""), strip_unicode(s))


_ISO_DATE = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.,][0-9]+)?)?"
    r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)\z"
)


def parse_instant(text: Column) -> Column:
    """ISO-8601 date-time with ``Z`` or an offset, as a UTC instant; else NULL."""
    return F.when(text.rlike(_ISO_DATE), F.try_to_timestamp(F.regexp_replace(text, ",", ".")))


def season_of_month(month: Column) -> Column:
    """Mar-May spring, Jun-Aug summer, Sep-Nov fall, other months winter; NULL stays NULL."""
    return (
        F.when(month.isNull(), F.lit(None).cast("string"))
        .when(month.between(3, 5), F.lit("spring"))
        .when(month.between(6, 8), F.lit("summer"))
        .when(month.between(9, 11), F.lit("fall"))
        .otherwise(F.lit("winter"))
    )


def _cleaned_columns() -> list[Column]:
    c = F.col
    aired = c("_aired")
    aired_obj = _k("aired") == "OBJECT"
    from_text = F.when(aired_obj, J.as_string(J.field(aired, "$.from")))
    to_text = F.when(aired_obj, J.as_string(J.field(aired, "$.to")))
    aired_from = parse_instant(from_text)
    aired_to = parse_instant(to_text)
    written_year = F.when(aired_from.isNotNull(), F.substring(from_text, 1, 4).cast("bigint"))
    written_month = F.when(aired_from.isNotNull(), F.substring(from_text, 6, 2).cast("int"))
    own_year = J.as_integer(c("_year"), _k("year"))
    jpg = c("_jpg")
    large = J.as_string(J.field(jpg, "$.large_image_url"))
    normal = J.as_string(J.field(jpg, "$.image_url"))
    synopsis_text = _optional_text(c("_synopsis"), _k("synopsis"))
    status = J.as_string(c("_status"), _k("status"))
    status_clean = strip_unicode(status)
    return [
        c("_item_id").alias("item_id"),
        strip_unicode(J.as_string(c("_title"), _k("title"))).alias("title"),
        _optional_text(c("_title_english"), _k("title_english")).alias("title_english"),
        J.names_of(c("_genres")).alias("genres"),
        J.as_double(c("_score"), _k("score")).alias("score"),
        J.as_integer(c("_members"), _k("members")).alias("members"),
        J.as_integer(c("_popularity"), _k("popularity")).alias("popularity"),
        J.as_integer(c("_rank"), _k("rank")).alias("rank"),
        aired_from.alias("aired_from"),
        aired_to.alias("aired_to"),
        F.when(status_clean.isNull() | (status_clean == ""), F.lit("Unknown"))
        .otherwise(status_clean)
        .alias("status"),
        J.as_integer(c("_episodes"), _k("episodes")).alias("episodes"),
        _optional_text(c("_duration"), _k("duration")).alias("duration"),
        _optional_text(c("_rating"), _k("rating")).alias("rating"),
        J.names_of(c("_studios")).alias("studios"),
        F.coalesce(written_year, F.when(own_year != 0, own_year)).alias("year"),
        season_of_month(written_month).alias("season"),
        F.coalesce(
            F.when(large != "", large), F.when(normal != "", normal)
        ).alias("image_url"),
        F.when(~F.lower(synopsis_text).isin(*SYNOPSIS_PLACEHOLDERS), synopsis_text).alias("synopsis"),
    ]


def normalize_classified(classified: DataFrame, keep: list[str]) -> DataFrame:
    return classified.where(F.col("reason").isNull()).select(*keep, *_cleaned_columns())


def normalize_records(records: DataFrame) -> DataFrame:
    """Flatten each accepted record into the 19 typed, cleaned catalog columns.

    Keeps the scan position (``run_id, feed, page, pos``) and ``fetched_at``.
    """
    keep = [c for c in ("run_id", "feed", "page", "pos", "fetched_at") if c in records.columns]
    return normalize_classified(classify_records(records), keep)


def filter_valid(clean: DataFrame, top_year: int = LATEST_YEAR) -> DataFrame:
    """Rows with an id and a title, score in [0, 10], year in [1900, ``top_year``]
    and episodes of at least 0; NULL passes the three range tests, NaN fails."""
    c = F.col
    return clean.where(
        c("item_id").isNotNull() & (c("item_id") != 0)
        & c("title").isNotNull() & (c("title") != "")
        & (c("score").isNull() | (~F.isnan("score") & c("score").between(0, 10)))
        & (c("year").isNull() | c("year").between(1900, top_year))
        & (c("episodes").isNull() | (c("episodes") >= 0))
    )


def project_items(records: DataFrame) -> DataFrame:
    """The 11-column item shape used by watch lists, without trimming or validation.

    Only JSON objects with an integer ``mal_id`` take part. The English title
    wins when it is a non-empty string; the year is the record's own field.
    """
    c = F.col
    r = c("rec")
    mal = J.field(r, "$.mal_id")
    eng = J.as_string(J.field(r, "$.title_english"))
    images = J.field(r, "$.images")
    jpg = J.field(r, "$.images.jpg")
    large = J.as_string(J.field(jpg, "$.large_image_url"))
    normal = J.as_string(J.field(jpg, "$.image_url"))
    keep = [x for x in ("run_id", "feed", "page", "pos", "fetched_at") if x in records.columns]
    objects = records.where(J.kind(r) == "OBJECT").withColumn("item_id", J.as_json_integer(mal))
    return objects.where(c("item_id").isNotNull()).select(
        *keep,
        "item_id",
        F.coalesce(F.when(eng != "", eng), J.as_string(J.field(r, "$.title"))).alias("title"),
        J.as_string(J.field(r, "$.synopsis")).alias("description"),
        F.when(
            J.present(images),
            F.coalesce(F.when(large != "", large), normal),
        ).alias("image_url"),
        J.names_of(J.field(r, "$.genres"), keep_empty=True).alias("genres"),
        J.as_typed(J.field(r, "$.episodes"), "integer", "bigint").alias("episodes"),
        J.as_typed(J.field(r, "$.status"), "string", "string").alias("status"),
        J.as_typed(J.field(r, "$.score"), "number", "double").alias("score"),
        J.as_typed(J.field(r, "$.year"), "integer", "bigint").alias("year"),
        J.as_typed(J.field(r, "$.rating"), "string", "string").alias("rating"),
        J.names_of(J.field(r, "$.studios"), keep_empty=True).alias("studios"),
    )


def first_per_key(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Keep the first row per key by ``order`` (``dropDuplicates`` would pick any).

    Written as a ``min_by`` aggregate, which combines partially before the
    shuffle, so a key with very many rows never gathers them in one task.
    """
    cols = [x for x in rows.columns]
    return rows.groupBy(*keys).agg(
        F.min_by(F.struct(*cols), F.struct(*order)).alias("_row")
    ).select("_row.*")


def last_per_key(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Keep the last row per key by ``order``, as a partial aggregate (skew-safe)."""
    cols = [x for x in rows.columns]
    return rows.groupBy(*keys).agg(
        F.max_by(F.struct(*cols), F.struct(*order)).alias("_row")
    ).select("_row.*")
