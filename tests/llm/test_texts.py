"""Classifiers by held-out labels, and licence notices by a plain search."""

import random
import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tallyspark.llm.licences import NOTICES, find_notices, run_licence_notices
from tallyspark.llm.quality import isotonic, quality_scores, run_quality_scores, train_quality
from tallyspark.llm.toxicity import toxicity_scores
from tallyspark.llm.words import ALPHANUMERIC, Words


def test_words_hash_alike_anywhere():
    words = Words(pa.array(["Ab cd", None, "cd ab", "é-AB"]), ALPHANUMERIC)
    a, b, c, d, e, f = words.hashes().tolist()
    assert a == d == f and b == c and len({a, b, e}) == 3
    assert words.text.tolist() == [0, 0, 2, 2, 3, 3] and words.counts.tolist() == [2, 0, 2, 2]


def test_quality_by_held_out_labels(spark, sf001, odd_docs, no_docs):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    held = run_quality_scores(spark, sf001).where("held_out").join(labels, "doc_id")
    assert held.where("predicted = quality").count() >= 0.9 * held.count()
    known = spark.createDataFrame([(3, 1), (5, 0), (7, None)], "doc_id long, quality int")
    assert odd_docs.count() == quality_scores(odd_docs, known).where("score between 0 and 1").count()
    assert quality_scores(no_docs, known).count() == 0


def test_fit_equals_plain_equations(spark):
    """Weights solve the ridge equations over all rows; steps are the isotonic fit of levels from the other parts."""
    draw = np.random.default_rng(3)
    x = draw.normal(size=(400, 6))
    y = (x[:, 0] * x[:, 1] + 0.3 * draw.normal(size=400) > 0).astype(float)
    rows = spark.createDataFrame([(a.tolist(), float(b)) for a, b in zip(x, y)], "x array<double>, y double").repartition(5)
    model = train_quality(rows, n_features=20)
    assert np.allclose(model.centre, x.mean(0)) and np.allclose(model.scale, x.std(0))
    z = model.features(x)
    fit = lambda use: np.linalg.solve(z[use].T @ z[use] + 1e-3 * np.eye(21), z[use].T @ y[use])
    assert np.allclose(model.weights, fit(np.ones(400, bool)))
    part = np.array([zlib.crc32(row.tobytes()) % 5 for row in x])
    levels = np.zeros(400, int)
    for k in range(5):
        levels[part == k] = np.clip(np.rint((z[part == k] @ fit(part != k) + 0.5) * 1000), 0, 2000)
    assert np.allclose(model.steps, isotonic(np.bincount(levels, y, 2001), np.bincount(levels, minlength=2001)))
    assert isotonic(np.array([1.0, 0, 3]), np.array([2, 2, 3])).tolist() == [0.3, 0.3, 0.875]


def test_toxicity_by_held_out_labels(spark, odd_docs, no_docs):
    """Texts of made-up words; one made-up word stands for an insult."""
    draw = random.Random(6)
    rows = []
    for i in range(600):
        words = [f"w{draw.randint(0, 400)}x" for _ in range(draw.randint(5, 150))]
        if i % 3 == 0:
            for _ in range(1 + len(words) // 25):
                words.insert(draw.randint(0, len(words)), "grobble")
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scores = toxicity_scores(docs, docs, F.col("doc_id") < 450).join(docs, "doc_id").where("doc_id >= 450")
    assert scores.where("(score >= 0.5) = (toxic = 1)").count() >= 135
    unknown = docs.select("doc_id", "toxic").limit(0)
    assert odd_docs.count() == toxicity_scores(odd_docs, unknown).where("score between 0 and 1").count()
    assert toxicity_scores(no_docs, unknown).count() == 0


def test_licence_notices(spark, sf001, odd_docs, no_docs):
    base = {n.phrase: n.label for n in NOTICES if n.base}
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    for row in run_licence_notices(spark, sf001).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), texts[row.doc_id]))
        places = [(i, label) for phrase, label in base.items() for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split()]
        assert (row.n_words, row.n_base, row.first_word) == (len(words), len(places), min(places)[0] if places else None)
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
    assert find_notices(odd_docs).count() == odd_docs.count() and find_notices(no_docs).count() == 0
    twice = spark.createDataFrame([(1, "CC-BY-NC, cc by nc; Under the MIT License")], "doc_id long, text string")
    assert [p.start for p in find_notices(twice).first().places] == [6, 0, 3]
