"""Audit how far the sources of a language differ in the words they use.

Texts repeat most of what stands between white space. Such chunks are counted
per document, every distinct chunk of the corpus is split into terms once, and
its terms are joined back to the counts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinoflow.llm.storage import stored

#: Runs of ASCII letters and of characters beyond ASCII.
TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
#: Bytes of text that a task counts before it hands the counts on.
COUNTED_TOGETHER = 1 << 25
#: Shares are whole billionths, so that sums of differences are exact.
UNIT = 1_000_000_000
#: Added to every count, so that no term has a share of zero.
PRIOR = 5

_COUNTS = "lang string, chunk string, documents bigint, ids array<bigint>, groups array<bigint>, counts array<bigint>"


def _starts(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.concatenate([np.ones(min(1, len(keys)), bool), keys[1:] != keys[:-1]]))


def _numbers(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().dictionary_encode().indices.to_numpy()


def _count_block(rows: pa.Table, least: int) -> pa.RecordBatch:
    """Count the chunks of some documents: one row for each language and chunk."""
    rows = rows.sort_by([("lang", "ascending"), ("group", "ascending")])
    langs, groups = _numbers(rows["lang"]), _numbers(rows["group"])
    words = pc.ascii_split_whitespace(rows["text"].combine_chunks())
    chunks = words.flatten().dictionary_encode()
    document = np.repeat(np.arange(len(rows)), pc.list_value_length(words).to_numpy())
    used = pc.greater(pc.binary_length(chunks.dictionary), 0).to_numpy(zero_copy_only=False)[chunks.indices.to_numpy()]
    # In order of chunk, then of document, so of language and group too.
    found, n = np.unique(chunks.indices.to_numpy()[used] * np.int64(len(rows)) + document[used], return_counts=True)
    chunk, document = np.divmod(found, max(1, len(rows)))
    in_lang = chunk * (langs.max(initial=0) + 1) + langs[document]
    first = _starts(in_lang)
    in_group = _starts(in_lang * (groups.max(initial=0) + 1) + groups[document])
    documents = np.diff(first, append=len(found))
    few = documents < least
    members = document[np.repeat(few, documents)]
    ends = np.concatenate([[0], np.cumsum(documents * few)])
    group_ends = np.searchsorted(in_group, np.append(first, len(found))).astype(np.int32)
    columns = {
        "lang": rows["lang"].take(document[first]).combine_chunks(),
        "chunk": chunks.dictionary.take(chunk[first]),
        "documents": documents,
        "ids": pa.ListArray.from_arrays(ends.astype(np.int32), rows["id"].take(members).combine_chunks()),
        "groups": pa.ListArray.from_arrays(group_ends, rows["group"].take(document[in_group]).combine_chunks()),
        "counts": pa.ListArray.from_arrays(group_ends, np.add.reduceat(n, in_group) if len(n) else n),
    }
    return pa.record_batch(list(columns.values()), list(columns))


def count_chunks(documents: DataFrame, least: int) -> DataFrame:
    """(lang, chunk, documents, ids, groups, counts): white-space chunks, counted in parts of the table.

    A chunk has several rows, which add up. ``counts`` belong to ``groups``.
    ``ids`` numbers the documents where they are fewer than ``least``.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size = [], 0
        for batch in batches:
            block.append(batch)
            size += batch.nbytes
            if size > COUNTED_TOGETHER:
                yield _count_block(pa.Table.from_batches(block), least)
                block, size = [], 0
        if block:
            yield _count_block(pa.Table.from_batches(block), least)

    texts = documents.withColumn("id", F.monotonically_increasing_id())
    return stored(texts.mapInArrow(count, _COUNTS), "chunk-counts")


def frequent_terms(partial: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """Terms in at least ``least`` documents of their language, and the chunks that hold them.

    Different chunks of one document can hold the same term. The most frequent
    chunk and the sum over all chunks enclose the number of documents. Only
    where ``least`` lies between the two are documents compared one by one, and
    these are few for each such term.

    Returns (lang, term, number), numbered at will, and (lang, chunk, number,
    times).
    """
    counts = stored(partial.groupBy("lang", "chunk").agg(F.sum("documents").alias("documents")), "chunks")
    lowered = F.translate("chunk", ascii_uppercase, ascii_lowercase)
    found = F.regexp_extract_all(lowered, F.lit(f"({TERM})"), F.lit(1))
    split = counts.select("chunk").distinct().select("chunk", found.alias("found"))
    times = F.size(F.filter("found", lambda term: term == F.col("term"))).alias("times")
    split = stored(split.select("chunk", "found", F.explode(F.array_distinct("found")).alias("term")).select("chunk", "term", times), "chunk-terms")
    bounds = counts.join(split, "chunk").groupBy("lang", "term").agg(F.max("documents").alias("low"), F.sum("documents").alias("high"))
    bounds = stored(bounds.where(F.col("high") >= least), "term-bounds")
    unclear = split.join(bounds.where(F.col("low") < least), "term").select("lang", "chunk", "term")
    each = partial.where("size(ids) > 0").join(unclear, ["lang", "chunk"]).select("lang", "term", F.explode("ids").alias("id")).distinct()
    each = each.groupBy("lang", "term").count().where(F.col("count") >= least)
    terms = bounds.where(F.col("low") >= least).select("lang", "term").unionByName(each.select("lang", "term"))
    terms = stored(terms.withColumn("number", F.monotonically_increasing_id()), "terms")
    return terms, split.join(terms, "term").select("lang", "chunk", "number", "times")


def share(n: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share in billionths, rounded down, plus one; exact for counts of any size."""
    n = n.cast("bigint")
    parts, by = UNIT * (n + PRIOR), total + PRIOR * terms
    large = F.lit(UNIT).cast("decimal(10,0)") * (n + PRIOR)
    fits = n < (1 << 63) // UNIT - PRIOR
    return 1 + F.when(fits, F.call_function("div", F.when(fits, parts), by)).otherwise(F.call_function("div", large, by))


def _differences(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """(a, b, value): summed share differences of any two sources of a language.

    A source lacks most terms, and all that it lacks have the same share there.
    The sum starts as if both lacked every term; then the terms of each side
    are put right, those of equal share together, and last the common ones.
    """
    def side(df: DataFrame, name: str, *columns: str) -> DataFrame:
        return df.select(F.col("group").alias(name), *columns, *(F.col(c).alias(f"{name}_{c}") for c in df.columns if c not in ("group", *columns)))

    def mirrored(df: DataFrame) -> DataFrame:
        return df.unionByName(df.select(F.col("b").alias("a"), F.col("a").alias("b"), "value"))

    groups = groups.select("group", "lang", "none", "terms")
    pairs = side(groups, "a", "lang").join(side(groups, "b", "lang"), "lang").where("a <> b")
    lacking = F.abs(F.col("a_none") - F.col("b_none"))
    alike = shares.groupBy(F.col("group").alias("a"), "share").agg(F.count("*").alias("n"))
    own = pairs.join(alike, "a").select("a", "b", (F.col("n") * (F.abs(F.col("share") - F.col("b_none")) - lacking)).alias("value"))
    shares = shares.select("group", "number", "share", "none")
    common = side(shares, "a", "number").join(side(shares, "b", "number"), "number").where("a < b")
    change = F.expr("abs(a_share - b_share) - abs(a_share - b_none) - abs(b_share - a_none)") + lacking
    common = common.groupBy("a", "b").agg(F.sum(change).alias("value"))
    start = pairs.select("a", "b", F.coalesce(F.col("a_terms") * lacking, F.lit(0)).alias("value"))
    return start.unionByName(mirrored(own)).unionByName(mirrored(common)).groupBy("a", "b").agg(F.sum("value").alias("value"))


def audit_sources(documents: DataFrame, least: int = 30, most_terms: int = 50) -> DataFrame:
    """(lang, source, part, item, value, rank): what sets the sources of a language apart.

    Part ``pair`` has every other source of the language with the summed
    differences of all term shares. Part ``term`` has the terms whose share in
    the source exceeds that in the whole language most, at most ``most_terms``.
    Needs text, lang and source; nulls count as empty texts and names. Repeated
    rows are documents of their own; an empty table gives no rows.
    """
    documents = documents.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("text", "lang", "source")))
    documents = documents.withColumn("group", F.xxhash64("lang", "source"))
    partial = count_chunks(documents, least)
    terms, chunks = frequent_terms(partial, least)
    uses = partial.select("lang", "chunk", "groups", "counts").join(chunks, ["lang", "chunk"])
    uses = uses.select("number", "times", F.inline(F.arrays_zip("groups", "counts")))
    counts = uses.groupBy(F.col("groups").alias("group"), "number").agg(F.sum(F.col("counts") * F.col("times")).alias("n"))
    counts = stored(counts, "term-counts")

    terms = terms.join(counts.groupBy("number").agg(F.sum("n").alias("lang_n")), "number")
    langs = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    totals = counts.groupBy("group").agg(F.sum("n").alias("total"))
    groups = documents.select("group", "lang", "source").distinct().join(totals, "group", "left").join(langs, "lang", "left")
    groups = groups.fillna(0, ["total", "terms"])
    groups = stored(groups.withColumn("none", F.when(F.col("terms") > 0, share(F.lit(0), F.col("total"), F.col("terms")))), "source-totals")
    shares = counts.join(groups.select("group", "total", "terms", "none"), "group")
    shares = stored(shares.select("group", "number", "none", share(F.col("n"), F.col("total"), F.col("terms")).alias("share")), "shares")

    names = groups.select("group", "lang", "source")
    pairs = _differences(shares, groups).join(names.toDF("a", "lang", "source"), "a").join(names.toDF("b", "_", "item"), "b")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    usual = terms.join(langs, "lang").select("number", "term", share(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("usual"))
    telling = shares.join(usual, "number").withColumn("value", F.col("share") - F.col("usual")).where("value > 0")
    best = Window.partitionBy("group").orderBy(F.col("value").desc(), "term")
    telling = telling.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most_terms).join(names, "group")
    order = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")).alias("rank")
    return pairs.select("*", order).unionByName(telling.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value", "rank"))


#: The audit in plain SQL (DuckDB): every term of every source, compared one by one.
SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
  SELECT row_number() OVER () AS id, coalesce(text, '') AS text, coalesce(lang, '') AS lang, coalesce(source, '') AS source
  FROM documents),
words AS (
  SELECT id, lang, source, unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM docs),
kept AS (SELECT lang, term, count(*)::HUGEINT AS n FROM words GROUP BY ALL HAVING count(DISTINCT id) >= 30),
langs AS (SELECT lang, count(*)::HUGEINT AS v, sum(n)::HUGEINT AS total FROM kept GROUP BY lang),
groups AS (SELECT DISTINCT lang, source FROM docs),
counts AS (SELECT lang, source, term, count(*)::HUGEINT AS n FROM words JOIN kept USING (lang, term) GROUP BY ALL),
totals AS (SELECT lang, source, sum(n)::HUGEINT AS total FROM counts GROUP BY ALL),
shares AS (
  SELECT g.lang, g.source, k.term, coalesce(c.n, 0) AS n,
    1 + 1000000000 * (coalesce(c.n, 0) + 5) // (coalesce(t.total, 0) + 5 * l.v) AS p,
    1 + 1000000000 * (k.n + 5) // (l.total + 5 * l.v) AS q
  FROM groups g JOIN kept k USING (lang) JOIN langs l USING (lang)
  LEFT JOIN totals t ON t.lang = g.lang AND t.source = g.source
  LEFT JOIN counts c ON c.lang = g.lang AND c.source = g.source AND c.term = k.term),
pairs AS (
  SELECT a.lang, a.source, b.source AS item, coalesce(sum(abs(x.p - y.p)), 0)::BIGINT AS value
  FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN shares x ON x.lang = a.lang AND x.source = a.source
  LEFT JOIN shares y ON y.lang = b.lang AND y.source = b.source AND y.term = x.term
  GROUP BY ALL),
every AS (
  SELECT lang, source, 'pair' AS part, item, value FROM pairs
  UNION ALL SELECT lang, source, 'term', term, (p - q)::BIGINT FROM shares WHERE n > 0 AND p > q)
SELECT lang, source, part, item, value, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM every QUALIFY part = 'pair' OR rank <= 50
"""
