"""Prepare a document table for training a language model, stage by stage.

Toxic and poor documents go, one document of each group of near-copies stays,
sources are mixed to their target weights, and the result is packed into
training sequences.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinoflow.llm import mixing, near_copies, packing, quality, toxicity
from kinoflow.llm.storage import stored
from kinoflow.sources import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity score below one half."""
    scored = toxicity.score_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return scored.where("score < 0.5").select("row.*")


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are long enough, vary, and read like usual text of their language."""
    return quality.keep_good(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of texts that share at least 80 percent of their passages."""
    return near_copies.keep_one(docs, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, in random but repeatable order.

    The mix is worked out on keys and sizes alone and then joined to the
    documents, so no task but a sort holds their texts. Repeated rows count as one document of
    their joint size. The order spreads copies and sources over the sequences
    that are packed from the result.
    """
    key = {"of_id": F.col("doc_id"), "of_source": F.col("source"), "of_text": F.xxhash64("text")}
    rows = docs.select(F.struct(*docs.columns).alias("document"), *(column.alias(name) for name, column in key.items()))
    sizes = rows.groupBy(*key).agg(F.sum(mixing.count_words(F.col("document.text"))).alias("size"))
    mixed = mixing.mix_sources(stored(sizes, "mixed-sizes"), "of_source", key="of_text").where("copies > 0")
    taken = mixed.select(*(F.col(f"row.{name}").alias(f"taken_{name}") for name in key), "copies")
    same = [rows[name].eqNullSafe(taken[f"taken_{name}"]) for name in key]
    copies = rows.join(taken, same).withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    copies = copies.withColumn("place", F.xxhash64("of_id", "of_text", "copy"))
    return copies.repartition("place").sortWithinPartitions("place").select("document.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of 4096 tokens, one row per piece of a document."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near-copies", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each stage's result is stored."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
