"""Mix sources to target sizes by entropy balancing."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kinoflow.llm.storage import stored

MOST_COPIES = 3
#: Documents whose rates are rounded together.
ROUNDED_TOGETHER = 10_000


def count_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def target_sizes(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Add ``target`` to (source, source_size): shares of the total by repeating weights.

    Sources take the weights in the order of their code points, null last. No
    target exceeds ``MOST_COPIES`` times its source; what is cut off goes to
    the others by weight until nothing is above.

    With x the words due per unit of weight, a source gets the smaller of
    x * weight and its limit. Sorted by limit / weight, the sources at their
    limit come first, so x follows from running sums.
    """
    order = Window.orderBy(F.col("source").isNull(), F.encode("source", "UTF-8"))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(order) - 1) % len(weights) + 1)
    rows = sources.withColumn("weight", weight).withColumn("limit", F.col("source_size") * MOST_COPIES)
    full = Window.orderBy(F.col("limit") / F.col("weight"), "source")
    everything = Window.partitionBy()
    before = F.coalesce(F.sum("limit").over(full.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    left = F.sum("weight").over(full.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    rows = rows.withColumn("due", (F.sum("source_size").over(everything) - before) / left)
    free = F.when(F.col("due") * F.col("weight") <= F.col("limit"), F.col("due"))
    rows = rows.withColumn("due", F.max(free).over(everything))
    target = F.least(F.col("limit"), F.coalesce(F.col("due") * F.col("weight"), F.col("limit")))
    return rows.select("source", "source_size", target.cast("double").alias("target"))


def _relative_size() -> Column:
    """Size of a document by its source's mean; 0 in a source without words."""
    return F.coalesce(F.try_divide(F.col("size") * F.col("documents"), "source_size"), F.lit(0.0))


def _rate(tilt: Column, x: Column) -> Column:
    """Copies of a document: 1 without tilt, never above ``MOST_COPIES``."""
    return MOST_COPIES / (1 + (MOST_COPIES - 1) * F.exp(-tilt * x))


def balance_sources(sizes: DataFrame, targets: DataFrame, tolerance: float = 1e-7) -> DataFrame:
    """Add ``tilt`` to the targets: the solution of the convex dual for each source.

    ``sizes`` has the number ``n`` of documents by source and size. A document
    of x times its source's mean size gets ``_rate(tilt, x)`` copies, of all
    rates that meet the target the closest to one copy each in relative
    entropy. Every Newton step is one aggregate over ``sizes``; a step out of
    the bracket around the solution halves the bracket instead.
    """
    start = {"tilt": 0.0, "low": -500.0, "high": 500.0}
    state = stored(targets.withColumns({k: F.lit(v) for k, v in start.items()}), "tilts")
    x = _relative_size()
    rate, words = _rate(F.col("tilt"), x), F.col("n") * F.col("size")
    for _ in range(60):
        rows = sizes.withColumnRenamed("source", "of").join(state, F.col("of").eqNullSafe(F.col("source")))
        sums = rows.groupBy(*state.columns).agg(
            F.sum(words * rate).alias("taken"), F.sum(words * x * rate * (1 - rate / MOST_COPIES)).alias("slope")
        )
        sums = sums.withColumn("miss", F.col("taken") - F.col("target"))
        low = F.when(F.col("miss") < 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(F.col("miss") > 0, F.col("tilt")).otherwise(F.col("high"))
        sums = sums.withColumns({"low": low, "high": high})
        newton = F.col("tilt") - F.try_divide("miss", "slope")
        inside = newton.between(F.col("low"), F.col("high"))
        done = F.abs("miss") <= tolerance * F.col("target")
        tilt = F.when(done, F.col("tilt")).when(inside, newton).otherwise((F.col("low") + F.col("high")) / 2)
        sums = stored(sums.withColumns({"tilt": tilt, "open": ~done & (F.col("high") - F.col("low") > 1e-9)}), "tilts")
        state = sums.select(*state.columns)
        if sums.where("open").isEmpty():
            break
    else:
        raise RuntimeError("the rates of some sources did not settle on their targets")
    return state.select("source", "source_size", "documents", "target", F.round("tilt", 7).alias("tilt"))


def _round_rates(rows: pa.Table) -> pa.Table:
    """Turn rates into whole copies, carrying what is over to the next smaller document."""
    rows = rows.sort_by([("size", "descending"), ("draw", "ascending")])
    copies, carried = [], 0.0
    for size, rate in zip(rows["size"].to_pylist(), rows["rate"].to_pylist(), strict=True):
        due = rate * size + carried
        n = min(MOST_COPIES, max(0, round(due / size))) if size else 1
        copies.append(n)
        carried = due - n * size
    return rows.select(["row", "size", "source_size", "target"]).append_column("copies", pa.array(copies, pa.int32()))


def mix_sources(documents: DataFrame, source: str = "source", size: str = "size", key: str = "doc_id") -> DataFrame:
    """(row, size, source_size, target, copies): how often the mix takes each document.

    ``row`` holds all columns of ``documents``, whatever their names. Targets
    are those of ``target_sizes``; copies are whole and at most
    ``MOST_COPIES``. Documents without words are taken once. Rows with a null
    source form one source. The result depends on the rows alone, so reruns
    agree; repeated rows are balanced like any others.
    """
    rows = documents.select(
        F.col(source).alias("of"),
        F.col(size).alias("size"),
        F.xxhash64(key, size).alias("draw"),
        F.struct(*documents.columns).alias("row"),
    )
    sizes = stored(rows.groupBy(F.col("of").alias("source"), "size").agg(F.count("*").alias("n")), "sizes")
    totals = sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"), F.sum("n").alias("documents"))
    targets = target_sizes(totals).join(
        totals.select(F.col("source").alias("s"), "documents"), F.col("source").eqNullSafe(F.col("s"))
    )
    tilts = balance_sources(sizes, targets.drop("s"))
    rows = rows.join(tilts, F.col("of").eqNullSafe(F.col("source")))
    full = F.col("target") >= MOST_COPIES * F.col("source_size") * (1 - 1e-9)
    x = _relative_size()
    rows = rows.withColumn("rate", F.when(full, F.lit(float(MOST_COPIES))).otherwise(F.coalesce(_rate(F.col("tilt"), x), F.lit(1.0))))
    part = F.pmod("draw", F.ceil(F.col("documents") / ROUNDED_TOGETHER))
    rows = rows.select("source", part.alias("part"), "row", "size", "draw", "rate", "source_size", "target")
    out = StructType([rows.schema[name] for name in ("row", "size", "source_size", "target")]).add("copies", "integer")
    return rows.groupBy("source", "part").applyInArrow(_round_rates, out)
