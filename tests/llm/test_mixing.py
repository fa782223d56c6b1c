"""Targets against repeated sharing, and what a mix takes against its targets."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyspark.llm.mixing import choose, count_words, mix_sources, run_source_mix


def shared_targets(sizes, weights=(5, 2, 1), limit=3):
    """Shares all words by weight; what is above a source's limit is shared again by the others."""
    order = sorted((s for s in sizes if s is not None), key=str.encode) + [None] * (None in sizes)
    weight, fixed = {s: weights[i % len(weights)] for i, s in enumerate(order)}, {}
    while True:
        free = [s for s in order if s not in fixed]
        unit = (sum(sizes.values()) - sum(fixed.values())) / (sum(weight[s] for s in free) or 1)
        over = {s: limit * sizes[s] for s in free if unit * weight[s] > limit * sizes[s]}
        if not over:
            return fixed | {s: unit * weight[s] for s in free}
        fixed |= over


def check(rows):
    sizes, taken, target = Counter(), Counter(), {}
    for row in rows:
        assert row.taken == row.copies * row["size"] and 0 <= row.copies <= 3
        sizes[row.source] += row["size"]
        taken[row.source] += row.taken
        target[row.source] = row.target
    assert {row.source: row.source_size for row in rows} == dict(sizes)
    assert target == pytest.approx(shared_targets(sizes))
    return {s: abs(taken[s] - target[s]) for s in sizes}, sizes


def test_all_documents(spark, odd_dir):
    rows = run_source_mix(spark, odd_dir).collect()
    off, sizes = check(rows)
    assert all(off[s] <= 10 + sizes[s] / 200 for s in sizes)
    assert sorted(rows, key=lambda r: r.doc_id) == run_source_mix(spark, odd_dir).orderBy("doc_id").collect()


def test_a_hot_source_is_cut_in_one_of_its_bins(spark):
    docs = spark.range(30000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, "hot").otherwise(F.concat(F.lit("s"), F.col("id") % 7)).alias("source"),
                                     (F.col("id") % 90 + 1).alias("words"))
    off, _ = check(mix_sources(docs, F.col("words")).collect())
    assert max(off.values()) <= 1


def test_preferred_documents_come_first(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 2000, "a").otherwise("b").alias("source"))
    rows = mix_sources(docs, F.lit(10), (1, 3), preference=F.when(F.col("doc_id") % 2 == 0, 9)).where("source = 'a'").collect()
    share = [np.mean([r.copies for r in rows if r.doc_id % 2 == odd]) for odd in (0, 1)]
    assert share[0] > 0.7 and share[1] < 0.3 and sum(share) == pytest.approx(1, abs=0.01)


def test_odd_rows(spark, odd_docs, no_docs):
    docs = odd_docs.withColumn("source", F.when(F.col("doc_id") > 2, "s")).withColumn("target", F.lit(1))
    repeated = docs.union(docs.where("doc_id = 6"))
    rows = mix_sources(repeated, count_words(F.col("text"))).collect()
    check(rows)
    assert len(rows) == repeated.count() and len({r.taken for r in rows if r.doc_id == 6}) == 1
    assert mix_sources(no_docs.withColumn("source", F.lit("s")), F.lit(1)).count() == 0
    assert choose(10, np.array([], int)).tolist() == [] and choose(7, np.array([5, 9, 7])).tolist() == [False, False, True]
