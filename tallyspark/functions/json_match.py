"""JSON containment (``document @> filter``) as a native Variant predicate.

The filter is a small Python value known when the plan is built, so the
predicate is unrolled into typed Variant tests: objects recurse by key,
arrays need every wanted element to be contained in some element, and
scalars must agree in type and value (1 differs from "1").

SQL users give a filter as text, which may come from a column, so for them the
same rules run on Arrow batches (``json_contains``).
"""

from __future__ import annotations

import json
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_NUMERIC = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def _key_path(key: str) -> str:
    return "$[" + json.dumps(key, ensure_ascii=False).replace("'", "\\'") + "]" if not key.isidentifier() else f"$.{key}"


def contains(v: Column, want) -> Column:
    """Variant ``v`` contains the Python JSON value ``want``; never NULL."""
    t = F.schema_of_variant(v)
    if isinstance(want, dict):
        cond = F.coalesce(t.startswith("OBJECT"), F.lit(False))
        for key, sub in want.items():
            child = F.try_variant_get(v, _key_path(key), "variant")
            cond = cond & child.isNotNull() & contains(child, sub)
        return cond
    if isinstance(want, list):
        arr = F.try_variant_get(v, "$", "array<variant>")
        cond = F.coalesce(t.startswith("ARRAY"), F.lit(False))
        for item in want:
            cond = cond & F.coalesce(F.exists(arr, _element_test(item)), F.lit(False))
        return cond
    if want is None:
        return F.coalesce(t == F.lit("NULL"), F.lit(False))
    if isinstance(want, bool):
        same = (t == F.lit("BOOLEAN")) & (F.try_variant_get(v, "$", "boolean") == F.lit(want))
        return F.coalesce(same, F.lit(False))
    if isinstance(want, (int, float)):
        same = t.rlike(_NUMERIC) & (F.try_variant_get(v, "$", "double") == F.lit(float(want)))
        return F.coalesce(same, F.lit(False))
    same = (t == F.lit("STRING")) & (F.try_variant_get(v, "$", "string") == F.lit(str(want)))
    return F.coalesce(same, F.lit(False))


def _element_test(item):
    return lambda x: contains(x, item)


def metadata_contains(metadata: Column | str, filter_obj: dict) -> Column:
    """JSON text ``metadata`` contains ``filter_obj``; null or invalid JSON contains nothing."""
    col = F.col(metadata) if isinstance(metadata, str) else metadata
    return contains(F.try_parse_json(col), filter_obj)


def _parsed(text: str | None) -> tuple:
    """The JSON value of ``text`` in a tuple; empty where there is none."""
    def refuse(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    try:
        return (json.loads(text, parse_constant=refuse),)
    except (TypeError, ValueError):
        return ()


def value_contains(value, want) -> bool:
    """``contains`` for parsed JSON values."""
    if isinstance(want, dict):
        return isinstance(value, dict) and all(key in value and value_contains(value[key], sub) for key, sub in want.items())
    if isinstance(want, list):
        return isinstance(value, list) and all(any(value_contains(x, item) for x in value) for item in want)
    if isinstance(want, (int, float)) and not isinstance(want, bool):
        return isinstance(value, (int, float)) and not isinstance(value, bool) and float(value) == float(want)
    return type(value) is type(want) and value == want


def register_json_contains(spark: SparkSession) -> None:
    """Make ``json_contains(document, filter)`` callable from SQL; both are JSON text, and the result is never NULL."""

    @F.pandas_udf("boolean")
    def json_contains(documents: pd.Series, filters: pd.Series) -> pd.Series:
        wanted = lru_cache(maxsize=1000)(_parsed)
        pairs = ((_parsed(text), wanted(want)) for text, want in zip(documents, filters))
        return pd.Series([bool(value and want) and value_contains(value[0], want[0]) for value, want in pairs], dtype=bool)

    spark.udf.register("json_contains", json_contains)
