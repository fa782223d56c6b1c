"""Topic search, chunking and the model-driven jobs with offline stand-in models."""

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from compare import assert_matches_sql
from tallyspark.operators.chunking import _chunked, split_recursive_text
from tallyspark.plans import trends
from tallyspark.plans import trends_sql as S


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_search_topics_match_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(trends.run_search_topics(spark, data_dir), data_dir, S.SEARCH_TOPICS_SQL)


def test_score_threshold_is_strict(spark):
    arts = spark.createDataFrame(
        [(1, "2024-03-24", "vector", "index x"), (2, "2024-03-24", "a", "contract"),
         (3, "2024-03-18", "vector index", ""), (4, "2024-03-19", "Vector", "INDEX")],
        "article_id long, published_at string, title string, text string") \
        .selectExpr("article_id", "cast(published_at as date) as published_at", "title", "text")
    got = [(r.topic, r.article_id, r.score) for r in
           trends.search_topics(arts, ["vector index", "contract risk", "vector index extra"]).collect()]
    # 'contract risk' scores 0.5 and 2 of 3 words is 0.667; article 3 is exactly 7 days old.
    assert sorted(got) == [("vector index", 1, 1.0), ("vector index", 4, 1.0),
                           ("vector index extra", 1, 2 / 3), ("vector index extra", 4, 2 / 3)]


@pytest.mark.parametrize("size,overlap,markdown", [(700, 100, True), (700, 140, False), (50, 10, True)])
def test_recursive_chunks_bounded_and_cover(size, overlap, markdown):
    text = ("# Title\n\nFirst paragraph with words. " * 20 + "\n```\ncode block\n```\n---\n"
            + "x" * 1600 + "\n\nКириллица и эмодзи 🌷 " * 30)
    chunks = split_recursive_text(text, size, overlap, markdown)
    assert chunks and all(0 < len(c) <= size for c in chunks)
    joined = "".join(chunks)
    for word in set(text.split()):
        assert word in joined
    assert split_recursive_text("", size, overlap, markdown) == []


def test_digest_one_report_per_topic(spark, sf001):
    selected = trends.run_search_topics(spark, sf001)
    per_topic = {r.topic: r["count"] for r in selected.groupBy("topic").count().collect()}
    reports = {r.topic: r for r in trends.run_trend_digest(spark, sf001).collect()}
    assert set(reports) == set(per_topic)
    for topic, r in reports.items():
        assert r.articles == per_topic[topic] and r.report.startswith(f"# Weekly digest: {topic}")
        assert r.error is None


def test_expense_items_and_json_keys(spark):
    from pyspark.sql import functions as F

    from tallyspark.functions.json_match import contains
    from tallyspark.plans.budget import extract_expenses
    texts = spark.createDataFrame([(1, 1, "\U0001F355 pizza 250"), (2, 1, " /note 300"), (3, 1, "/note 300")],
                                  "update_id long, telegram_id long, text string") \
        .selectExpr("*", "timestamp'2024-01-01' + make_interval(0, 0, 0, update_id) AS ts", "timestamp'2024-01-01' AS received_at")
    got = {r.update_id: (r["item"], int(r.amount)) for r in extract_expenses(texts).collect()}
    assert got == {1: ("\U0001F355 pizza", 250), 2: ("/note", 300)}
    doc = spark.range(1).select(F.parse_json(F.lit('{"дата акта": 1}')).alias("v"))
    assert doc.select(contains(doc["v"], {"дата акта": 1})).first()[0]


def test_chunks_leave_a_task_a_few_documents_at_a_time():
    docs = pa.RecordBatch.from_arrays([pa.array(range(1000)), pa.array(["some words " * 100] * 1000)], names=["id", "text"])
    batches = list(_chunked(iter([docs]), ["id", "chunk_no", "chunk"], 100, 0, False))
    assert max(len(set(b["id"].to_pylist())) for b in batches) <= 64
    rows = [row for b in batches for row in zip(*b.to_pydict().values())]
    assert rows == [(i, no, c) for i in range(1000) for no, c in enumerate(split_recursive_text("some words " * 100, 100, 0, False))]
