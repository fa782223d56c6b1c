"""Retrieval against reference SQL and hand-built vectors and metadata."""

import re

import pytest
from tallyspark.functions.json_match import metadata_contains


def test_containment_rules(spark):
    docs = [(1, '{"label": 1, "tags": ["a", "b"], "loc": {"page": 2, "line": 7}}'),
            (2, '{"label": "1", "tags": ["b"]}'),
            (3, None), (4, "not json"), (5, "[1, 2]"), (6, '{"label": 1.0}')]
    df = spark.createDataFrame(docs, "id long, metadata string")

    def ids(f):
        return sorted(r.id for r in df.where(metadata_contains("metadata", f)).collect())

    assert ids({}) == [1, 2, 6]
    assert ids({"label": 1}) == [1, 6]
    assert ids({"label": "1"}) == [2]
    assert ids({"tags": ["b"]}) == [1, 2]
    assert ids({"tags": ["a", "b"], "loc": {"page": 2}}) == [1]
    assert ids({"loc": {"page": 3}}) == []
