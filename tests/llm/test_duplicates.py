"""Duplicate operators against definitions written out, on made-up rows."""

import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from compare import assert_matches_sql
from pyspark.sql import Row
from pyspark.sql import functions as F

from tallyspark.llm import jaccard
from tallyspark.llm.cleaning import drop_near_duplicates
from tallyspark.llm.exact_dedup import EXACT_DUPLICATES_SQL, drop_exact_duplicates, duplicate_groups, run_exact_duplicates
from tallyspark.llm.jaccard import Similarity, near_duplicates
from tallyspark.llm.nearest import nearest_neighbours
from tallyspark.llm.warc import PAGE_ARCHIVES_SQL, read_archives, run_page_archives, write_archives
from tallyspark.llm.words import NOT_SPACE, Words


def test_exact_duplicates(spark, sf001, odd_dir, odd_docs, no_docs):
    for data_dir in (sf001, odd_dir):
        assert_matches_sql(run_exact_duplicates(spark, data_dir), data_dir, EXACT_DUPLICATES_SQL)
    lazy = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in duplicate_groups(odd_docs).collect()}
    assert lazy[0] == (2, 3, False) and lazy[2] == (2, 3, True) and lazy[4] == (3, 2, False) and lazy[5] == (5, 1, True)
    assert drop_exact_duplicates(odd_docs).columns == odd_docs.columns and drop_exact_duplicates(odd_docs).count() == 6
    assert duplicate_groups(no_docs).count() == 0


def test_repeated_rows_stay_once(spark):
    rows = [(1, "a b", "x"), (1, "a b", "x"), (2, "ab", "x"), (3, "c", None), (3, "c", None), (3, "c ", None), (4, "d", "x"), (None, "e", "x"), (None, "f", "x")]
    left = drop_exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert sorted(map(tuple, left.collect()), key=lambda r: r[1]) == [rows[0], rows[5], rows[6], rows[7], rows[8]]


def test_rows_that_share_an_id_are_judged_one_by_one(spark):
    """Only the copy under a shared id goes, not the other text; the same without an id."""
    long, other, third = (" ".join(f"{c}{i}" for i in range(50)) for c in "abc")
    rows = [(1, long), (5, long + " end"), (5, other), (None, long + " fin"), (None, third), (None, None)]
    left = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(left.collect(), key=str) == sorted([rows[0], rows[2], rows[4], rows[5]], key=lambda r: str(Row(doc_id=r[0], text=r[1])))


def components(texts, rule):
    """Smallest index that links lead to, by comparing every pair."""
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        sets.append({tuple(words[i:i + rule.words]) for i in range(max(1, len(words) - rule.words + 1))} if words else set())
    first = list(range(len(sets)))
    for i, j in combinations(range(len(sets)), 2):
        if sets[i] and len(sets[i] & sets[j]) >= rule.least * len(sets[i] | sets[j]):
            a, b = sorted((first[i], first[j]))
            first = [a if x == b else x for x in first]
    return [(len(s), c) for s, c in zip(sets, first)]


@pytest.mark.parametrize("rule, group", [(Similarity(), 10_000), (Similarity(5, Fraction(4, 5)), 7)])
def test_near_duplicates(spark, monkeypatch, rule, group):
    """Chains of edited copies, short texts and a shared passage; also with groups cut into small parts."""
    monkeypatch.setattr(jaccard, "_GROUP_DOCS", group)
    draw = random.Random(4)
    word = lambda: f"w{draw.randint(0, 3000)}"
    passage, texts = [word() for _ in range(50)], [None, "", " ", "one", "one", "one two three"]
    for _ in range(12):
        base = [word() for _ in range(draw.randint(4, 120))]
        for _ in range(draw.randint(1, 12)):
            base = [word() if draw.random() < 0.01 else w for w in base]
            texts.append(" ".join(base + passage * (draw.random() < 0.2)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = [(r.n_shingles, r.component_id) for r in near_duplicates(docs, rule).orderBy("doc_id").collect()]
    assert got == components(texts, rule)


def test_frequent_shingles_of_copies_count_once(spark, monkeypatch):
    """Six texts share 60 of 100 shingles, and a later batch repeats them all: only the copies are alike."""
    monkeypatch.setattr(jaccard, "_BUCKET_SHINGLES", 100)
    passage = " ".join(f"p{i}" for i in range(63))
    texts = [" ".join([passage, *(f"t{k}w{i}" for i in range(40))]) for k in range(6)] * 2
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    batch_rows = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(batch_rows)
    spark.conf.set(batch_rows, "6")
    try:
        got = [(r.n_shingles, r.component_id) for r in near_duplicates(docs).orderBy("doc_id").collect()]
    finally:
        spark.conf.set(batch_rows, before)
    assert got == components(texts, Similarity()) == [(100, i % 6) for i in range(12)]


def test_frequent_shingles_spread_over_tasks(spark):
    """Small partitions of one slice each don't send all their frequent shingles to one task."""
    texts = [" ".join(f"t{k}w{i}" for i in range(20)) for k in range(32)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    frequent = np.unique(jaccard.shingle_sets(Words(pa.array(texts), NOT_SPACE), 4)[0])
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        tasks = jaccard._shared_shingles(docs, Similarity(), 8, frequent).select(F.spark_partition_id()).distinct().count()
    finally:
        spark.conf.set(coalesce, before)
    assert tasks > 1


def test_near_duplicates_take_odd_texts(odd_docs, no_docs):
    got = {r.doc_id: r.component_id for r in near_duplicates(odd_docs).collect()}
    assert got == {i: 3 if i == 4 else i for i in range(9)}
    assert near_duplicates(no_docs).count() == 0


def test_archives(spark, sf001, odd_dir, tmp_path):
    for data_dir in (sf001, odd_dir):
        assert_matches_sql(run_page_archives(spark, data_dir), data_dir, PAGE_ARCHIVES_SQL)
    big = "<p>é</p>" * 300
    pages = spark.createDataFrame([(1, "http://a/\nb", big), (2, None, None), (3, "u", big), (4, "u", "x"), (5, "v", "x")], "page_id long, url string, html string")
    got = {r.page_id: (r.record_type, r.refers_to, r.payload_bytes) for r in read_archives(write_archives(pages, f"{tmp_path}/w"), f"{tmp_path}/w").collect()}
    assert got == {1: ("revisit", 3, 2700), 2: ("response", None, 0), 3: ("response", None, 2700), 4: ("response", None, 1), 5: ("response", None, 1)}


def test_nearest_neighbours(spark):
    random_vectors = np.random.default_rng(5).normal(size=(300, 16))
    random_vectors[200:220] = random_vectors[0]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(random_vectors)] + [(300, None), (301, [0.0] * 16), (302, [float("nan")] * 16), (303, [1.0] * 3)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_neighbours(vectors, F.col("vec_id") % 20 == 0, block_rows=64).collect()
    lengths = np.linalg.norm(random_vectors, axis=1)
    for q in range(0, 300, 20):
        score = random_vectors @ random_vectors[q] / lengths / lengths[q]
        score[q] = -2
        best = sorted(range(300), key=lambda i: (-round(score[i], 12), i))[:5]
        assert [r.vec_id for r in sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])] == best
    assert {r.query_id for r in found} == set(range(0, 300, 20))
    assert nearest_neighbours(vectors.limit(0), F.lit(True)).count() == 0


def test_vector_blocks_are_not_broadcast(spark):
    """The blocks hold a copy of every vector for each block they meet, which must not pass through Spark's driver."""
    vectors = spark.range(200).select(F.col("id").alias("vec_id"), F.array(F.col("id") + 1.0, F.lit(1.0)).alias("embedding"))
    found = nearest_neighbours(vectors, F.col("vec_id") % 20 == 0, block_rows=16)
    assert len(found.collect()) == 50
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
