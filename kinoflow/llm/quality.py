"""Document quality from counts and from distances to ordinary prose of the language.

All work is done by Spark's own functions. The text is read once; everything
after that runs on one narrow row of counts per document.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinoflow.llm.storage import stored

#: How often each language's commonest words come in 1,000 words of ordinary prose, rounded.
COMMON_WORDS = {
    "en": {
        "the": 60, "of": 31, "and": 28, "to": 25, "a": 22, "in": 20, "is": 11, "that": 10, "for": 9, "it": 9, "was": 8,
        "on": 7, "with": 7, "as": 7, "be": 6, "by": 5, "are": 5, "this": 5, "at": 5, "not": 5, "from": 4, "or": 4, "have": 4,
    },
    "de": {
        "der": 34, "die": 33, "und": 27, "in": 18, "den": 12, "zu": 11, "von": 10, "das": 10, "mit": 8, "ist": 8, "sich": 7,
        "des": 7, "auf": 7, "im": 7, "dem": 7, "nicht": 7, "für": 6, "ein": 6, "eine": 6, "als": 5, "auch": 5, "es": 5, "an": 4,
    },
    "fr": {
        "de": 52, "la": 31, "le": 25, "et": 23, "les": 20, "des": 16, "en": 13, "un": 12, "du": 12, "une": 10, "que": 10,
        "est": 10, "pour": 8, "qui": 8, "dans": 8, "par": 6, "au": 6, "sur": 6, "pas": 6, "plus": 5, "ne": 5, "se": 5, "avec": 4,
    },
    "es": {
        "de": 60, "la": 36, "que": 30, "el": 27, "en": 26, "y": 25, "a": 19, "los": 16, "se": 12, "del": 12, "las": 10,
        "un": 10, "por": 9, "con": 9, "no": 9, "una": 8, "su": 7, "para": 7, "es": 7, "al": 6, "lo": 6, "como": 5, "más": 4,
    },
}
#: Bins of the word histogram; one more holds all other words.
VOCABULARY = sorted(set().union(*COMMON_WORDS.values()))
#: Shares of small letters, capitals, digits, symbols and other marks in ordinary prose.
CHARACTERS = (0.945, 0.03, 0.005, 0.001, 0.019)
#: German writes its nouns with capitals.
CHARACTERS_OF = {"de": (0.915, 0.06, 0.005, 0.001, 0.019)}
#: Texts with fewer words are too short for their histograms to mean anything.
LEAST_WORDS = 50
#: Clean text stays below this sum of its two Jensen-Shannon distances (each 0 to 1).
MOST_DISTANCE = 0.425
#: The same for the characters alone, in languages whose common words are not listed.
MOST_CHARACTER_DISTANCE = 0.18

_SPACE = r"\x20\x09-\x0D"


def _from(array: Column, place: int) -> Column:
    """The array from its ``place``-th element on."""
    return F.slice(array, place, F.greatest(F.size(array), F.lit(1)))


def text_counts(documents: DataFrame, keep: list[Column]) -> DataFrame:
    """``keep`` and one column for each count of the text; a null text has none.

    n_words: runs of characters that are not ASCII white space. word_chars:
    code points in them. n_symbols: characters of ``#*$%&|<>``. n_dup_lines:
    lines with a word that equal an earlier line. n_repeat_words: words that
    lie in a three-word window found at least twice. upper, digits, marks:
    further character classes; n_odd is all but small letters and letters without
    case. common: how often each word of ``VOCABULARY`` occurs.
    """
    names = documents.select(*keep).columns
    rows = documents.select(*keep, F.coalesce("text", F.lit("")).alias("body"))
    rows = rows.select(
        *names,
        F.regexp_extract_all("body", F.lit(f"([^{_SPACE}]+)"), F.lit(1)).alias("words"),
        F.filter(F.split("body", "\n"), lambda line: line.rlike(f"[^{_SPACE}]")).alias("lines"),
        F.regexp_replace("body", rf"[\p{{Ll}}\p{{Lo}}\p{{M}}{_SPACE}]+", "").alias("odd"),
    )
    # Pairs of neighbours come from zip_with: looking up elements by number costs several times as much.
    rows = rows.withColumn("hashes", F.transform("words", lambda word: F.xxhash64(word)))
    rows = rows.withColumn("pairs", F.zip_with("hashes", _from(F.col("hashes"), 2), lambda x, y: F.xxhash64(x, y)))
    windows = F.zip_with("pairs", _from(F.col("hashes"), 3), lambda x, y: F.when(y.isNotNull(), F.xxhash64(x, y)))
    rows = rows.withColumn("windows", F.slice(windows, 1, F.greatest(F.size("words") - 2, F.lit(0))))
    places = F.arrays_zip("windows", F.sequence(F.lit(1), F.size("windows")))
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    rows = rows.withColumn("sorted", F.when(repeats, F.sort_array(places)))

    def equal(x: Column, y: Column) -> Column:
        both = F.array(*(place["1"] + i for place in (x, y) for i in range(3)))
        return F.when(x["windows"] == y["windows"], both)

    repeated = F.array_compact(F.zip_with("sorted", _from(F.col("sorted"), 2), equal))

    def count(pattern: str) -> Column:
        return (F.length("odd") - F.length(F.regexp_replace("odd", pattern, ""))).cast("bigint")

    forms = [form for word in VOCABULARY for form in {word, word.capitalize(), word.upper()}]
    common = F.concat_ws("  ", F.filter("words", lambda word: word.isin(forms)))
    rows = rows.withColumn("common", F.concat(F.lit(" "), F.lower(common), F.lit(" ")))

    def times(word: str) -> Column:
        spaced = f" {word} "
        left = F.length(F.replace("common", F.lit(spaced), F.lit("")))
        return ((F.length("common") - left) / len(spaced)).cast("int")

    return rows.select(
        *names,
        F.size("words").cast("bigint").alias("n_words"),
        F.length(F.concat_ws("", "words")).cast("bigint").alias("word_chars"),
        count("[#*$%&|<>]+").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.when(F.col("sorted").isNull(), 0)
        .otherwise(F.size(F.array_distinct(F.flatten(repeated))))
        .cast("bigint")
        .alias("n_repeat_words"),
        F.length("odd").cast("bigint").alias("n_odd"),
        count(r"\p{Lu}+").alias("n_upper"),
        count("[0-9]+").alias("n_digits"),
        F.array(*map(times, VOCABULARY)).alias("common"),
    )


def _divergence(p: Column, q: Column) -> Column:
    """Jensen-Shannon divergence, 0 to 1, of two histograms given as arrays of shares."""

    def part(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)

    parts = F.zip_with(p, q, lambda x, y: part(x, y) + part(y, x))
    return F.aggregate(parts, F.lit(0.0), lambda so_far, x: so_far + x) / 2


def _distance(divergence: Column) -> Column:
    return F.sqrt(F.greatest(divergence, F.lit(0.0)))


def _by_language(language: Column, references: dict[str, list[float]], otherwise: Column) -> Column:
    for name, shares in references.items():
        otherwise = F.when(language == name, F.array(*map(F.lit, shares))).otherwise(otherwise)
    return otherwise


def word_reference(language: str) -> list[float]:
    """Shares of the words of ``VOCABULARY``, and of all others, in ordinary prose."""
    shares = [COMMON_WORDS[language].get(word, 0) / 1000 for word in VOCABULARY]
    return [*shares, 1 - sum(shares)]


def judge_quality(documents: DataFrame) -> DataFrame:
    """One row per document: its counts, distances, base_failed and kept.

    base_failed: fewer than 50 words, or over half of them in repeated
    three-word windows. Of the others, a document is rejected when its
    histograms of character classes and of common words lie too far from
    those of ordinary prose in its ``lang``. The references are fixed, so a
    document's verdict doesn't depend on the other documents. A language without
    listed words, or a null one, has a null word_distance and is judged by its
    characters alone.

    A short sample of a language strays from it by chance. What that adds to
    the words' divergence on average is taken off.

    Columns: doc_id, lang, the counts of ``text_counts``, char_distance,
    word_distance, base_failed, kept, text_key. Needs doc_id, text and lang; repeated
    rows get equal results.
    """
    columns = [F.col("doc_id"), F.col("lang"), F.xxhash64("text").alias("text_key")]
    rows = stored(text_counts(documents, columns), "text-counts")
    n_words, lang = F.col("n_words"), F.col("lang")
    marks = F.col("n_odd") - F.col("n_upper") - F.col("n_digits") - F.col("n_symbols")
    characters = F.array(F.col("word_chars") - F.col("n_odd"), "n_upper", "n_digits", "n_symbols", marks)
    others = n_words - F.aggregate("common", F.lit(0).cast("bigint"), lambda so_far, x: so_far + x)
    usual = _by_language(lang, CHARACTERS_OF, F.array(*map(F.lit, CHARACTERS)))
    usual_words = _by_language(lang, {name: word_reference(name) for name in COMMON_WORDS}, F.lit(None))
    long = n_words >= LEAST_WORDS
    rows = rows.withColumns({
        "characters": F.when(long, F.transform(characters, lambda x: x / F.col("word_chars"))),
        "common_words": F.when(long, F.transform(F.array_append("common", others), lambda x: x / n_words)),
    })
    by_chance = len(COMMON_WORDS["en"]) / (8 * math.log(2) * n_words)
    rows = rows.withColumns({
        "char_distance": _distance(_divergence(F.col("characters"), usual)),
        "word_distance": F.when(usual_words.isNotNull(), _distance(_divergence(F.col("common_words"), usual_words) - by_chance)),
        "base_failed": ~long | (100 * F.col("n_repeat_words") > 50 * n_words),
    })
    near = F.coalesce(
        F.col("char_distance") + F.col("word_distance") <= MOST_DISTANCE, F.col("char_distance") <= MOST_CHARACTER_DISTANCE
    )
    return rows.select(
        *["doc_id", "lang", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"],
        *["char_distance", "word_distance", "base_failed"],
        (~F.col("base_failed") & F.coalesce(near, F.lit(False))).alias("kept"),
        "text_key",
    )


def keep_good(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` that ``judge_quality`` keeps, unchanged."""
    good = judge_quality(documents).where("kept").select(F.col("doc_id").alias("id"), "text_key").distinct()
    same = documents["doc_id"].eqNullSafe(good["id"]) & (F.xxhash64(documents["text"]) == good["text_key"])
    return documents.join(good, same, "left_semi")
