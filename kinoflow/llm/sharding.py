"""Deal documents into shards that all have the mixture of the whole."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A sorted order is cut into cells; one task sorts the rows of a cell.
LEAST_CELLS, CELL_ROWS = 1024, 20_000


def _numbered(rows: DataFrame, group: Column, cell: Column, order: list[str], name: str) -> DataFrame:
    """Number rows from 0 in the order of (cell, order) within each group; add the group's size.

    Rows are sorted cell by cell; only the cells' counts are summed up along
    the whole order. They are joined by the keys by which the rows were sorted,
    so the rows move once.
    """
    keys = ["group", "cell"]
    rows = rows.withColumns({"group": group, "cell": cell})
    cells = rows.groupBy(*keys).agg(F.count("*").alias("n"))
    whole = Window.partitionBy("group")
    ahead = whole.orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    ahead = F.coalesce(F.sum("n").over(ahead), F.lit(0))
    cells = cells.select(*keys, ahead.alias("ahead"), F.sum("n").over(whole).alias("size"))
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    rows = rows.withColumn("place", place).join(cells, keys)
    return rows.withColumn(name, F.col("ahead") + F.col("place") - 1).drop("place", "ahead", *keys)


def interleave_shards(
    documents: DataFrame, shards: int, source: str = "source", key: str = "doc_id", seed: int = 17
) -> DataFrame:
    """(row, shard, slot): every row of ``documents`` as a struct, dealt to a shard.

    Within its source each row gets a rank in a seeded random order; the rank
    over the source's size is its place between 0 and 1. All rows, sorted by
    that place, are cut into ``shards`` runs whose lengths differ by one at
    most, so each shard holds every source in proportion. ``slot`` counts from
    0 within a shard.

    Rows without a source count as one source. Repeated rows are dealt like
    any others, and all columns come back in ``row`` whatever their names.
    """
    total = documents.count()
    cells = max(LEAST_CELLS, total // CELL_ROWS)
    rows = documents.select(
        F.col(source).alias("source"),
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key)), 1).alias("draw"),
        F.xxhash64(*documents.columns).alias("tie"),
        F.struct(*documents.columns).alias("row"),
    )
    cell = F.shiftright(F.shiftright("draw", 32) * cells, 31)
    rows = _numbered(rows, F.xxhash64("source"), cell, ["draw", "tie"], "rank")
    rows = rows.select("row", "source", ((F.col("rank") + 0.5) / F.col("size")).alias("place_in_source"))
    cell = F.floor(F.col("place_in_source") * cells)
    rows = _numbered(rows, F.lit(0), cell, ["place_in_source", "source"], "position")
    # Shard s begins at the ceiling of s * total / shards, in whole numbers.
    rows = rows.withColumn("shard", F.expr(f"position * {shards} div {max(total, 1)}"))
    slot = F.expr(f"position - (shard * {total} + {shards - 1}) div {shards}")
    return rows.select("row", F.col("shard").cast("int").alias("shard"), slot.alias("slot"))
