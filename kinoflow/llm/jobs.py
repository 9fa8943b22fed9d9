"""Corpus jobs: each reads whole tables below a folder and returns its result.

Every function takes a session and the folder that holds ``<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinoflow.llm import (
    alignment, divergence, languages, license_scan, mixing, near_copies, ngram_model, packing, quality, sharding, toxicity,
    url_rules, vector_join,
)
from kinoflow.llm.storage import stored
from kinoflow.sources import read_table


def pack_sequences(spark: SparkSession, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's tokens packed into sequences of at most 4096, one row per piece.

    ids_crc32 is the checksum of the piece's ids as little-endian unsigned
    32-bit numbers.
    """
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack_documents(read_table(spark, base, "documents"), file)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def near_copy_groups(spark: SparkSession, base: str) -> DataFrame:
    """Each document's group of near-copies and whether it is the one to keep."""
    return near_copies.find_near_copies(read_table(spark, base, "documents"))


def deal_shards(spark: SparkSession, base: str) -> DataFrame:
    """All documents in 24 shards whose row counts differ by one at most.

    size is the text's UTF-8 bytes plus 8 for the id; a null text has no bytes.
    """
    dealt = sharding.interleave_shards(read_table(spark, base, "documents"), 24)
    text = F.encode(F.coalesce("row.text", F.lit("")), "UTF-8")
    return dealt.select(
        "row.doc_id",
        (F.octet_length(text) + 8).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def mix_to_weights(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document a mix of all sources by repeating weights takes."""
    documents = read_table(spark, base, "documents")
    sizes = stored(documents.select("doc_id", "source", mixing.count_words(F.col("text")).alias("size")), "word-counts")
    mixed = mixing.mix_sources(sizes)
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return mixed.select("row.doc_id", "size", "source_size", "target", taken, "copies")


#: Known verdicts as (verdict, host, start of the path).
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


#: Fewer pages with the same verdict prove nothing about their addresses.
LEAST_EXAMPLES = 20


def judge_urls(spark: SparkSession, base: str) -> DataFrame:
    """Allow or block every page by its address.

    ``URL_RULES`` decide where one fits. For all other addresses association
    rules are mined from the pages whose document is labelled: the number after
    the first folder of the path is its doc_id. Toxic and poor ones are to be
    blocked. An address counts once, however many pages repeat it.
    """
    pages = read_table(spark, base, "pages").select("page_id", "url")
    host, path = url_rules.host_and_path(F.col("url"))
    pages = pages.withColumns({"host": host, "path": path})
    pages = pages.withColumn("fixed", url_rules.fixed_rule(F.col("host"), F.col("path"), URL_RULES))
    items = url_rules.parts(F.col("host"), F.col("path")).alias("items")
    labels = read_table(spark, base, "labels").where("quality in (0, 1) and toxic in (0, 1)")
    labels = labels.selectExpr("doc_id", "if(quality = 0 or toxic = 1, 'block', 'allow') verdict")
    doc_id = F.regexp_extract("path", "^/[^/]*/([0-9]+)", 1).try_cast("bigint")
    addresses = pages.select("url", items, doc_id.alias("doc_id")).dropDuplicates(["url"])
    known = stored(addresses.join(labels, "doc_id").select("items", "verdict"), "known-urls")
    least_support = max(0.002, min(1.0, LEAST_EXAMPLES / max(known.count(), 1)))
    mined = stored(url_rules.mine_rules(known, least_support), "url-rules")
    open_urls = pages.where("fixed is null and url is not null").select("url", items).dropDuplicates(["url"])
    judged = url_rules.apply_rules(open_urls, mined)
    verdict = F.coalesce("fixed.verdict", "verdict", F.lit("allow")).alias("verdict")
    return pages.join(judged, "url", "left").select("page_id", "host", "path", F.col("fixed.rule").alias("rule"), verdict)


def judge_documents(spark: SparkSession, base: str) -> DataFrame:
    """Text counts of every document and whether its quality lets it stay."""
    return quality.judge_quality(read_table(spark, base, "documents")).select(
        *["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"],
        *["char_distance", "word_distance"],
    )


def score_documents(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is held out of the training."""
    documents = read_table(spark, base, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scored = toxicity.score_toxicity(documents, read_table(spark, base, "labels").where(~held_out))
    scored = scored.select("row.doc_id", "score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def link_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Groups of embeddings whose cosine is at least 0.93 within a label."""
    return vector_join.link_vectors(read_table(spark, base, "embeddings"))


def language_scores(spark: SparkSession, base: str) -> DataFrame:
    """Log10 probability of every document under a model of six sevenths of them."""
    documents = read_table(spark, base, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    scores = ngram_model.score_texts(documents, documents.where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def license_notices(spark: SparkSession, base: str) -> DataFrame:
    """Every licence notice in the documents."""
    return license_scan.find_licenses(read_table(spark, base, "documents"))


def source_divergence(spark: SparkSession, base: str) -> DataFrame:
    """How far the sources of each language differ in the words they use."""
    return divergence.audit_sources(read_table(spark, base, "documents"))


def token_alignment(spark: SparkSession, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and of a piece tokenizer line up in every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    files = (os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return alignment.align_documents(read_table(spark, base, "documents"), *files)


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document; a fifth of the ids is held out of the training."""
    documents = read_table(spark, base, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    found = languages.identify_languages(documents.select("doc_id", "text"), documents.where(~held_out))
    return found.select("row.doc_id", "lang_pred", "score").select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
