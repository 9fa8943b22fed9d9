"""Find all pairs of similar vectors with an epsilon grid order.

Vectors of equal labels are sorted by the grid cells in which their leading
principal components lie, and cut into sequences. Two sequences are compared
only where their boxes come closer than epsilon, and recursively only the
halves that do.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinoflow.llm.components import smallest_ids
from kinoflow.llm.storage import rows_per_batch, stored

#: Principal components that span the grid.
GRID = 4
#: Vectors in a sequence, and in a part that is compared without more cuts.
SEQUENCE, LEAF = 2048, 256


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _moments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in batches:
        if batch.num_rows:
            x = _matrix(batch.column(0))
            total = x.T @ x if total is None else total + x.T @ x
    if total is not None:
        rows = pa.array(np.arange(len(total)), pa.int32())
        yield pa.record_batch({"row": rows, "sums": pa.array(list(total), pa.list_(pa.float64()))})


def principal_axes(units: DataFrame, size: int) -> np.ndarray:
    """The ``GRID`` directions in which ``units`` (one array column) spread most.

    Only sums of products reach the driver, one matrix of ``size`` x ``size``.
    """
    rows = units.mapInArrow(_moments, "row int, sums array<double>").select("row", F.posexplode("sums"))
    matrix = np.zeros((size, size))
    for row, column, x in rows.groupBy("row", "pos").agg(F.sum("col")).collect():
        matrix[row, column] = x
    return np.linalg.eigh(matrix)[1][:, ::-1][:, :GRID]


def _sequences(axes: np.ndarray) -> Callable:
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch["label"].to_numpy()
            edges = np.flatnonzero(np.diff(labels)) + 1
            for start, stop in zip([0, *edges], [*edges, len(labels)], strict=True):
                for at in range(start, stop, SEQUENCE):
                    part = batch.slice(at, min(SEQUENCE, stop - at))
                    places = _matrix(part["unit"]) @ axes
                    yield pa.record_batch({
                        "label": part["label"][:1],
                        "block": part["node"][:1],
                        "low": pa.array([places.min(axis=0)], pa.list_(pa.float64())),
                        "high": pa.array([places.max(axis=0)], pa.list_(pa.float64())),
                        "nodes": pa.array([part["node"].to_numpy().tobytes()]),
                        "copies": pa.array([part["copies"].to_numpy().tobytes()]),
                        "units": pa.array([_matrix(part["unit"]).tobytes()]),
                    })

    return cut


def join_sequences(
    a: np.ndarray, b: np.ndarray, axes: np.ndarray, similarity: float
) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``a`` and ``b`` (unit vectors in grid order) that are similar enough.

    Both sequences are halved as long as they are long and their boxes along
    the axes are not provably too far apart.
    """
    found: list[tuple[np.ndarray, np.ndarray]] = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    waiting = [(0, len(a), 0, len(b))]
    x, y = a @ axes, b @ axes
    while waiting:
        i, j, k, m = waiting.pop()
        p, q = x[i:j], y[k:m]
        gap = np.maximum(np.maximum(p.min(axis=0) - q.max(axis=0), q.min(axis=0) - p.max(axis=0)), 0)
        if (gap**2).sum() > 2 - 2 * similarity + 1e-9:
            continue
        if max(j - i, m - k) <= LEAF:
            rows, columns = np.nonzero(a[i:j] @ b[k:m].T >= similarity)
            found.append((rows + i, columns + k))
        elif j - i >= m - k:
            h = (i + j) // 2
            waiting += [(i, h, k, m), (h, j, k, m)]
        else:
            h = (k + m) // 2
            waiting += [(i, j, k, h), (i, j, h, m)]
    rows, columns = zip(*found, strict=True)
    return np.concatenate(rows), np.concatenate(columns)


def _lowest_linked(rows: np.ndarray, columns: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` places the lowest place that its links lead to."""
    lowest, before = np.arange(n), None
    while before is None or (lowest != before).any():
        before = lowest.copy()
        np.minimum.at(lowest, rows, before[columns])
        np.minimum.at(lowest, columns, before[rows])
        lowest = lowest[lowest]
    return lowest


def _compare(axes: np.ndarray, similarity: float) -> Callable:
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                nodes, copies, units = (
                    [np.frombuffer(pair[f"{name}_{side}"], kind) for side in "ab"]
                    for name, kind in (("nodes", np.int64), ("copies", np.int64), ("units", np.float64))
                )
                a, b = (u.reshape(len(n), -1) for u, n in zip(units, nodes, strict=True))
                rows, columns = join_sequences(a, b, axes, similarity)
                if pair["block_a"] == pair["block_b"]:
                    apart = rows != columns
                    rows, columns = rows[apart], columns[apart]
                    links = np.bincount(rows, copies[0][columns], len(a))
                    nodes = nodes[0]
                else:
                    links = np.concatenate(
                        [np.bincount(rows, copies[1][columns], len(a)), np.bincount(columns, copies[0][rows], len(b))]
                    )
                    nodes, columns = np.concatenate(nodes), columns + len(a)
                lowest = _lowest_linked(rows, columns, len(nodes))
                some = links > 0
                yield pa.record_batch({
                    "node": nodes[some], "piece": nodes[lowest[some]], "links": links[some].astype(np.int64)
                })

    return compare


def link_vectors(vectors: DataFrame, similarity: float = 0.93) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors``.

    Rows with equal labels are linked when their cosine, in double precision,
    is at least ``similarity``. n_links counts the other rows linked directly,
    component_id is the smallest vec_id that links lead to, and kept marks
    that vector. Vectors that are null, zero, without a label, or hold null or
    non-finite components link with nothing; shorter vectors count as filled
    up with zeros. A null vec_id gets a null component and stays.

    Equal vectors with equal labels are one node with a number of copies. A
    pair of sequences yields one row per linked vector and no list of pairs:
    its number of links and one vector it is connected with.
    """
    spark = vectors.sparkSession
    number = F.col("embedding").cast("array<double>")
    fine = F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    length = F.sqrt(F.aggregate(number, F.lit(0.0), lambda total, x: total + x * x))
    usable = F.coalesce(fine & (length > 0) & F.col("label").isNotNull(), F.lit(False))
    rows = vectors.select("vec_id", "label", "embedding", F.when(usable, F.xxhash64("label", "embedding")).alias("node"))
    size = vectors.agg(F.max(F.size("embedding"))).first()[0] or 0
    some = rows.where("node is not null").groupBy("node").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("label").cast("bigint").alias("label"),
        F.first("embedding").cast("array<double>").alias("embedding"),
    )
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x))
    some = some.withColumn("length", length)
    filled = F.concat("embedding", F.array_repeat(F.lit(0.0), size - F.size("embedding")))
    unit = F.transform(filled, lambda x: x / F.col("length"))
    nodes = stored(some.select("node", "id", "copies", "label", unit.alias("unit")), "vectors")
    members = nodes.select("node", "id")

    axes = principal_axes(nodes.select("unit"), size)
    width = math.sqrt(2 - 2 * similarity)
    cells = [
        F.floor(F.aggregate(F.zip_with("unit", F.lit(axis.tolist()), lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x) / width)
        for axis in axes.T
    ]
    order = ["label", *(f"cell_{i}" for i in range(len(cells))), "node"]
    ordered = nodes.withColumns({f"cell_{i}": cell for i, cell in enumerate(cells)})
    ordered = ordered.repartitionByRange(*order).sortWithinPartitions(*order).select("label", "node", "copies", "unit")
    blocks = stored(
        ordered.mapInArrow(
            _sequences(axes),
            "label bigint, block bigint, low array<double>, high array<double>, nodes binary, copies binary, units binary",
        ),
        "sequences",
    )
    boxes = blocks.select("label", "block", "low", "high")
    gap = F.zip_with(
        F.zip_with("low_a", "high_b", lambda x, y: x - y),
        F.zip_with("low_b", "high_a", lambda x, y: x - y),
        lambda x, y: F.greatest(x, y, F.lit(0.0)),
    )
    near = F.aggregate(gap, F.lit(0.0), lambda total, x: total + x * x) <= 2 - 2 * similarity + 1e-9
    pairs = boxes.toDF("label", "block_a", "low_a", "high_a").join(boxes.toDF("label", "block_b", "low_b", "high_b"), "label")
    pairs = pairs.where((F.col("block_a") <= F.col("block_b")) & near).select("block_a", "block_b")
    data = blocks.select("block", "nodes", "copies", "units")
    for side in "ab":
        pairs = pairs.join(data.toDF(*(f"{name}_{side}" for name in data.columns)), f"block_{side}")
    with rows_per_batch(spark, 8):
        links = stored(pairs.mapInArrow(_compare(axes, similarity), "node bigint, piece bigint, links bigint"), "linked")
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    groups = smallest_ids(links.select("node", "piece"), members).join(nodes.select("node", "copies"), "node")
    found = rows.select("vec_id", "node").join(groups.join(counts, "node", "left"), "node", "left")
    component = F.when(F.col("vec_id").isNotNull(), F.coalesce("component_id", "vec_id"))
    return found.select(
        "vec_id",
        (F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )
