"""Vector expressions: cosine similarity computed in double precision."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _sum(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def norm(a: Column) -> Column:
    return F.sqrt(_sum(F.transform(a, lambda x: x.cast("double") * x.cast("double"))))


def cosine_similarity(a: Column, b: Column) -> Column:
    """Dot product over the product of norms; NULL for a null or zero vector or unequal lengths."""
    dot = _sum(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")))
    na, nb = norm(a), norm(b)
    ok = a.isNotNull() & b.isNotNull() & (F.size(a) == F.size(b)) & (na > 0) & (nb > 0)
    return F.when(ok, dot / (na * nb))


def vector_literal(values) -> Column:
    """A query vector as an array<float> literal."""
    return F.array(*[F.lit(float(v)) for v in values]).cast("array<float>")
