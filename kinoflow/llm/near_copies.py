"""Near-copies of documents by one-permutation MinHash and confirmed links.

Each text becomes the set of hashes of its distinct runs of ``SHINGLE`` words.
One hash permutation is cut into bins, the smallest hash of a bin is one value
of the signature, and an empty bin borrows the value of a filled one chosen by
its own fixed sequence (optimal densification). Texts that agree on all values
of a band share a bucket.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinoflow.llm.components import connected_components, smallest_ids
from kinoflow.llm.storage import stored
from kinoflow.llm.words import mix, word_hashes

SHINGLE = 5
_WEIGHTS = mix(np.arange(1, 64, dtype=np.uint64)) | np.uint64(1)


def band_layout(percent: int) -> tuple[int, int]:
    """Number of bands and of values in each for links from ``percent`` on.

    Two texts at 0.85 similarity miss all of 24 bands of 6 values with a chance
    of about 1 in 100,000, two at 0.8 all of 30 bands of 5 with 1 in 150,000.
    Further below, more pairs are missed.
    """
    return (24, 6) if percent >= 85 else (30, 5)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text, the sorted hashes of its distinct shingles.

    A text with fewer than ``SHINGLE`` words has one shingle, its whole word
    sequence; one without words, or a null, has none.
    """
    for _, words, at in word_hashes(texts):
        runs = np.empty(0, np.uint64)
        if len(words) >= SHINGLE:
            runs = sum(words[i : len(words) - SHINGLE + 1 + i] * _WEIGHTS[i] for i in range(SHINGLE))
            runs = mix(runs)
        for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
            if b - a >= SHINGLE:
                yield np.unique(runs[a : b - SHINGLE + 1])
            elif b > a:
                short = (words[a:b] * _WEIGHTS[: b - a]).sum(dtype=np.uint64)
                yield mix(np.array([short ^ _WEIGHTS[10 + b - a]]))
            else:
                yield np.empty(0, np.uint64)


def set_key(shingles: np.ndarray) -> int:
    """One signed 64-bit number for a whole set."""
    total = mix(shingles ^ _WEIGHTS[20]).sum(dtype=np.uint64) + np.uint64(len(shingles))
    return int(mix(np.array([total])).view(np.int64)[0])


def band_keys(sets: list[np.ndarray], n_bands: int, n_values: int) -> np.ndarray:
    """A row of ``n_bands`` bucket keys for each non-empty set."""
    bins = n_bands * n_values
    edges = np.arange(bins, dtype=np.uint64) * np.uint64(2**64 // bins)
    values = np.zeros((len(sets), bins), np.uint64)
    filled = np.zeros((len(sets), bins), bool)
    for i, s in enumerate(sets):
        low = np.searchsorted(s, edges)
        filled[i] = low < np.append(low[1:], len(s))
        values[i, filled[i]] = s[low[filled[i]]]
    row, column = np.nonzero(~filled)
    step = np.uint64(0)
    while len(row):
        step += np.uint64(1)
        donor = (mix(column.astype(np.uint64) * _WEIGHTS[30] + step) % np.uint64(bins)).astype(np.int64)
        found = filled[row, donor]
        values[row[found], column[found]] = values[row[found], donor[found]]
        row, column = row[~found], column[~found]
    bands = values.reshape(len(sets), n_bands, n_values)
    keys = (bands * _WEIGHTS[:n_values]).sum(axis=2, dtype=np.uint64)
    return mix(keys + _WEIGHTS[31 : 31 + n_bands]).view(np.int64)


def _sketches(batches: Iterable[pa.RecordBatch], n_bands: int, n_values: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = list(shingle_sets(batch.column("text")))
        sizes = np.array([len(s) for s in sets], np.int64)
        some = sizes > 0
        keys = np.zeros(len(sets), np.int64)
        keys[some] = [set_key(s) for s in sets if len(s)]
        bands = band_keys([s for s in sets if len(s)], n_bands, n_values)
        yield pa.record_batch({
            "doc_id": batch.column("doc_id"),
            "n_shingles": pa.array(sizes),
            "node": pa.array(keys, mask=~some),
            "bands": pa.ListArray.from_arrays(
                np.concatenate([[0], np.cumsum(some * n_bands)]).astype(np.int32), bands.ravel()
            ),
        })


def _sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            part = batch.slice(start, 500)
            sets = list(shingle_sets(part.column("text")))
            ends = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
            yield pa.record_batch({
                "node": pa.array([set_key(s) for s in sets], pa.int64()),
                "shingles": pa.ListArray.from_arrays(ends, np.concatenate(sets).view(np.int64)),
            })


def _confirmed(links: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The links (a, b) whose full sets are at least ``percent`` similar."""
    both = F.size(F.array_intersect("x", "y"))
    pairs = links.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b")
    return pairs.where(100 * both >= percent * (F.size("x") + F.size("y") - both)).select("a", "b")


def _sharing_rare_shingles(nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of nodes of different pieces that can still be similar enough.

    With shingles ordered from rare to common, two sets of the wanted
    similarity share a shingle among the first few of each; how few follows
    from their sizes. No similar pair is missed, and texts that merely share
    common passages never meet.
    """
    shingles = nodes.join(sets, "node").select(
        "node", "piece", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle")
    )
    counts = shingles.groupBy("shingle").agg(F.count("*").alias("used"))
    order = Window.partitionBy("node").orderBy("used", "shingle")
    ranked = shingles.join(counts, "shingle").withColumn("place", F.row_number().over(order))
    ranked = ranked.where(f"used > 1 and place <= n - ceil({percent} * n / 100) + 1")
    ranked = stored(ranked.select("shingle", "node", "piece", "n", "place"), "rare")
    longer = ranked.toDF("shingle", "a", "p", "m", "i")
    shorter = ranked.where(f"place <= n - ceil({2 * percent} * n / {100 + percent}) + 1")
    pairs = longer.join(shorter.withColumnRenamed("node", "b"), "shingle")
    pairs = pairs.where(f"p != piece and (m > n or m = n and a > b) and 100 * n >= {percent} * m")
    # What follows the first shared shingle limits what the two can share in all.
    pairs = pairs.where(f"1 + least(m - i, n - place) >= {percent} * (m + n) / {100 + percent}")
    return pairs.select("a", "b").distinct()


def find_near_copies(documents: DataFrame, percent: int = 85) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``documents``.

    Two texts are linked when their shingle sets overlap by at least
    ``percent`` of their union, computed on the full sets; ``component_id`` is
    the smallest doc_id that links lead to, and that document is ``kept``.

    Texts with equal sets count as one node, however many there are. In each
    bucket all nodes are compared with the most connected one, so a bucket of
    any size yields one pair per member. Where that leaves a bucket in several
    pieces, an exact search by rare shingles finds the links between them.

    Needs the columns doc_id and text; others are ignored. Documents without
    words stand alone. Rows with a null doc_id are kept and linked with
    nothing. Repeated rows get equal results.
    """
    documents = documents.select("doc_id", "text")
    n_bands, n_values = band_layout(percent)
    sketch = partial(_sketches, n_bands=n_bands, n_values=n_values)
    sketches = stored(
        documents.mapInArrow(sketch, "doc_id bigint, n_shingles bigint, node bigint, bands array<bigint>"),
        "sketches",
    )
    nodes = sketches.where("node is not null and doc_id is not null")
    nodes = stored(nodes.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands")), "nodes")
    classes = nodes.select("node", "doc_id")

    members = nodes.select("node", F.explode("bands").alias("bucket"))
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = stored(members.join(sizes, "bucket"), "buckets")
    weights = members.groupBy("node").agg(F.sum("size").alias("weight"))
    centres = members.join(weights, "node").groupBy("bucket").agg(F.max(F.struct("weight", "node")).alias("most"))
    stars = members.join(centres.select("bucket", F.col("most.node").alias("b")), "bucket")
    stars = stars.where("node != b").select(F.col("node").alias("a"), "b").distinct()
    stars = stored(stars, "stars")
    wanted = stars.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(classes, "node")
    texts = documents.join(wanted.select("doc_id").distinct(), "doc_id").select("text")
    sets = texts.mapInArrow(_sets, "node bigint, shingles array<bigint>").dropDuplicates(["node"])
    sets = stored(sets, "shingles")
    links = stored(_confirmed(stars, sets, percent), "confirmed")
    pieces = connected_components(links)

    placed = members.select("node", "bucket").join(pieces, "node", "left")
    placed = placed.withColumn("piece", F.coalesce("component", "node"))
    split = placed.groupBy("bucket").agg(F.min("piece").alias("p"), F.max("piece").alias("q")).where("p != q")
    placed = placed.join(split, "bucket").select("node", "piece").distinct()
    rest = stored(_sharing_rare_shingles(placed, sets, percent), "rest")
    rest = _confirmed(rest, sets, percent)
    groups = smallest_ids(links.unionByName(rest), classes.withColumnRenamed("doc_id", "id"))
    found = sketches.drop("bands").join(groups, "node", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return found.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )


def keep_one(documents: DataFrame, percent: int = 85) -> DataFrame:
    """One row of ``documents`` for each group of near-copies, unchanged.

    Texts are linked from ``percent`` similarity on, as in ``find_near_copies``.
    """
    first = find_near_copies(documents, percent).where("kept").select(F.col("doc_id").alias("id")).distinct()
    rows = documents.join(first, documents["doc_id"].eqNullSafe(first["id"]), "left_semi")
    return rows.dropDuplicates(["doc_id", "text"])
