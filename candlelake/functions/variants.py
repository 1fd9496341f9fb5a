"""JSON values as VARIANT, with the provider clients' notion of truthiness.

Provider bodies mix numbers and numeric text, and their fallbacks are decided
by truthiness: a value is *falsy* when it is absent, JSON null, ``""``, numeric
zero, ``false``, ``[]`` or ``{}``. Text ``"0"`` is truthy. VARIANT keeps those
cases apart where a cast to string would not.

A *typed value* is ``struct<v: variant, k: string>``: the value and its kind,
worked out once. The tests below read only ``k`` and cheap casts of ``v``, so
expressions built from them stay small however they are combined.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse(text: Column) -> Column:
    """JSON text to VARIANT; null when the text is not valid JSON."""
    return F.try_parse_json(text)


def field(value: Column, key: str) -> Column:
    """Member ``key`` of a JSON object as VARIANT; SQL null when absent."""
    return F.try_variant_get(value, f"$.{key}", "variant")


def as_array(value: Column) -> Column:
    return F.try_variant_get(value, "$", "array<variant>")


def as_object(value: Column) -> Column:
    return F.try_variant_get(value, "$", "map<string,variant>")


def as_string(value: Column) -> Column:
    return F.try_variant_get(value, "$", "string")


def as_double(value: Column) -> Column:
    return F.try_variant_get(value, "$", "double")


def kind(value: Column) -> Column:
    """One of absent, null, array, object, string, boolean, integer, number.

    ``value`` should be a column reference or a field of one: it is read more
    than once.
    """
    scalar = F.schema_of_variant(value)
    return (
        F.when(value.isNull(), F.lit("absent"))
        .when(F.is_variant_null(value), F.lit("null"))
        .when(as_array(value).isNotNull(), F.lit("array"))
        .when(as_object(value).isNotNull(), F.lit("object"))
        .when(scalar == "STRING", F.lit("string"))
        .when(scalar == "BOOLEAN", F.lit("boolean"))
        .when(scalar == "BIGINT", F.lit("integer"))
        .otherwise(F.lit("number"))
    )


def typed(value: Column) -> Column:
    """The typed value ``struct<v, k>`` of a VARIANT."""
    return F.struct(value.alias("v"), kind(value).alias("k"))


def is_number(t: Column) -> Column:
    return t["k"].isin("integer", "number")


def truthy(t: Column) -> Column:
    """True unless the typed value is absent, null, "", 0, false, [] or {}."""
    k, v = t["k"], t["v"]
    return (
        F.when(k.isin("absent", "null") | k.isNull(), F.lit(False))
        .when(k == "string", as_string(v) != "")
        .when(k == "boolean", F.try_variant_get(v, "$", "boolean"))
        .when(k.isin("integer", "number"), as_double(v) != 0)
        .when(k == "array", F.size(as_array(v)) > 0)
        .otherwise(F.size(as_object(v)) > 0)
    )


def present(t: Column) -> Column:
    """Neither absent, JSON null nor the empty string."""
    k = t["k"]
    return k.isNotNull() & ~k.isin("absent", "null") & ~((k == "string") & (as_string(t["v"]) == ""))


def first_of(test, *ts: Column) -> Column:
    """The first typed value passing ``test``; null when none does."""
    return F.coalesce(*[F.when(test(t), t) for t in ts])
