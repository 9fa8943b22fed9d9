"""JSON access on ``VariantType`` values with the source's coercion rules.

Records arrive as JSON text whose fields may be absent, null or mistyped. A
variant keeps those cases apart: an absent path reads as SQL NULL, an explicit
JSON null as a variant null. Every accessor here uses the ``try_`` forms so a
bad value becomes NULL rather than failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMERIC_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DECIMAL", "DOUBLE", "FLOAT")


def parse(text: Column) -> Column:
    """JSON text to a variant; NULL when the text is not valid JSON."""
    return F.try_parse_json(text)


def field(v: Column, path: str) -> Column:
    """The sub-value at ``path`` as a variant; SQL NULL when absent."""
    return F.try_variant_get(v, path, "variant")


def kind(v: Column) -> Column:
    """Top-level JSON kind: OBJECT, ARRAY, STRING, BOOLEAN, VOID (null), or a number type.

    SQL NULL when the value itself is absent.
    """
    return F.substring_index(F.substring_index(F.schema_of_variant(v), "(", 1), "<", 1)


def is_null(v: Column) -> Column:
    """True for an explicit JSON null, False for any other present value, NULL when absent."""
    return F.is_variant_null(v)


def present(v: Column) -> Column:
    """The path exists and is not JSON null."""
    return v.isNotNull() & ~F.is_variant_null(v)


def is_number(v: Column, k: Column | None = None) -> Column:
    return (kind(v) if k is None else k).isin(*NUMERIC_KINDS)


def is_truthy(v: Column, k: Column | None = None) -> Column:
    """Python truthiness of a JSON value: null, false, 0, "", [] and {} are falsy.

    ``k`` is the value's precomputed ``kind``, when the caller has it.
    """
    k = kind(v) if k is None else k
    return (
        F.when(v.isNull(), F.lit(False))
        .when(k == "VOID", F.lit(False))
        .when(k == "BOOLEAN", F.coalesce(F.try_variant_get(v, "$", "boolean"), F.lit(False)))
        .when(k.isin(*NUMERIC_KINDS), F.coalesce(F.try_variant_get(v, "$", "double") != 0, F.lit(True)))
        .when(k == "STRING", F.try_variant_get(v, "$", "string") != "")
        .when(k == "ARRAY", F.coalesce(F.size(F.try_variant_get(v, "$", "array<variant>")) > 0, F.lit(True)))
        .when(k == "OBJECT", ~F.schema_of_variant(v).isin("OBJECT<>"))
        .otherwise(F.lit(True))
    )


def as_string(v: Column, k: Column | None = None) -> Column:
    """A JSON string's text; NULL for every other kind."""
    return F.when((kind(v) if k is None else k) == "STRING", F.try_variant_get(v, "$", "string"))


def as_integer(v: Column, k: Column | None = None) -> Column:
    """Integer coercion: numbers truncate toward zero, booleans give 1 or 0,
    strings of ASCII digits parse, anything else is NULL."""
    k = kind(v) if k is None else k
    s = F.try_variant_get(v, "$", "string")
    return (
        F.when(k.isin(*NUMERIC_KINDS) | (k == "BOOLEAN"), F.try_variant_get(v, "$", "bigint"))
        .when((k == "STRING") & s.rlike(r"^[0-9]+$"), s.try_cast("bigint"))
    )


def as_json_integer(v: Column, k: Column | None = None) -> Column:
    """A JSON number with an integral value as bigint; NULL for anything else."""
    k = kind(v) if k is None else k
    d = F.try_variant_get(v, "$", "double")
    return F.when(k.isin(*NUMERIC_KINDS) & (d == F.floor(d)), F.try_variant_get(v, "$", "bigint"))


def as_double(v: Column, k: Column | None = None) -> Column:
    """Double coercion: JSON numbers, or strings that read as a number; else NULL."""
    k = kind(v) if k is None else k
    return F.when(k.isin(*NUMERIC_KINDS) | (k == "STRING"), F.try_variant_get(v, "$", "double"))


def as_typed(v: Column, json_kind: str, sql_type: str) -> Column:
    """The value only when its JSON kind matches (``integer``, ``number``, ``string``)."""
    k = kind(v)
    if json_kind == "string":
        cond = k == "STRING"
    elif json_kind == "number":
        cond = k.isin(*NUMERIC_KINDS)
    elif json_kind == "integer":
        d = F.try_variant_get(v, "$", "double")
        cond = k.isin(*NUMERIC_KINDS) & (d == F.floor(d))
    else:
        raise ValueError(json_kind)
    return F.when(cond, F.try_variant_get(v, "$", sql_type))


def computed_once(c: Column) -> Column:
    """``c``, in a form that the optimizer does not copy into filters.

    Spark moves a filter on a computed column below the computation by copying
    the expression, and with it every JSON parse in it. It leaves filters on
    non-deterministic columns where they are; a partition's number, which is
    never negative, makes one without changing the value.
    """
    return F.when(F.spark_partition_id() >= 0, c)


def names_of(v: Column, keep_empty: bool = False) -> Column:
    """Array of objects -> their ``name`` values in order, by default without empty ones; [] otherwise."""
    arr = F.try_variant_get(v, "$", "array<variant>")
    names = F.transform(
        arr,
        lambda e: F.when(kind(e) == "OBJECT", as_string(field(e, "$.name"))),
    )
    return F.coalesce(
        F.filter(names, lambda n: n.isNotNull() & (F.lit(keep_empty) | (n != ""))),
        F.array().cast("array<string>"),
    )
