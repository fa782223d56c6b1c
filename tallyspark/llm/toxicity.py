"""Toxicity of texts: a recurrent network scores every overlapping window of every text.

The network learns from windows of a bounded sample of labelled documents.
What it finds in a document, its highest window and the number of windows, is
then calibrated on all labelled documents of a quarter that it never learns from.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.common import held_out, id_and_text, read_table, staged
from tallyspark.llm.recurrent import WINDOW, WindowNetwork, train_network
from tallyspark.llm.words import ALPHANUMERIC, Words, word_slices


def training_windows(docs: DataFrame, known: DataFrame, docs_per_label: int, windows_per_doc: int) -> pd.DataFrame:
    """(window, y): texts of random windows of sampled documents, at most ``windows_per_doc`` of each."""
    picked = [known.where(F.col("y") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(docs_per_label) for y in (0, 1)]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, y in zip(*(c.to_pylist() for c in batch.columns)):
                words, random = Words(pa.array([text]), ALPHANUMERIC), np.random.default_rng(abs(doc_id or 0))
                last = max(0, len(words.starts) - WINDOW)
                for at in np.unique(random.integers(0, last + 1, windows_per_doc)) if len(words.starts) else ():
                    end = min(at + WINDOW, len(words.starts)) - 1
                    rows.append((words.data[words.starts[at]:words.ends[end]].tobytes().decode(), y))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["window", "y"])

    # The sample's size is a parameter, so it may be broadcast; texts stay where they are.
    return docs.join(F.broadcast(picked[0].union(picked[1])), "doc_id").select("doc_id", "text", "y").mapInArrow(cut, "window string, y long").toPandas()


def highest_windows(docs: DataFrame, network: WindowNetwork) -> DataFrame:
    """(doc_id, top, windows): the highest logit among all windows of each text, and how many there are."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, words in word_slices(batch, "text", ALPHANUMERIC):
                logits, text = network.logits(words)
                first = np.searchsorted(text, np.arange(part.num_rows))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(np.maximum.reduceat(logits, first).astype(float)),
                                                  pa.array(np.bincount(text, minlength=part.num_rows))], names=["doc_id", "top", "windows"])

    return staged(docs.mapInArrow(score, "doc_id long, top double, windows long"), "toxicity")


def _terms(top, windows, log):
    return [top, top * 0 + 1, log(windows)]


def calibrate(found: DataFrame, known: DataFrame) -> np.ndarray:
    """Weights of a logistic fit of the labels on (top, 1, log windows), over counts of rounded values."""
    cells = (found.join(known, "doc_id").groupBy(F.round(F.greatest(F.lit(-20.0), F.least(F.lit(20.0), "top")), 1).alias("top"),
                                                  F.round(F.log2("windows")).alias("doublings"))
             .agg(F.sum("y").alias("ones"), F.count("*").alias("n")).toPandas().astype(float))
    x = np.column_stack(_terms(cells["top"].to_numpy(), 2.0 ** cells["doublings"].to_numpy(), np.log)).reshape(len(cells), 3)
    weights = np.array([1.0, 0.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (cells["ones"].to_numpy() - cells["n"].to_numpy() * p) - 0.1 * (weights - [1.0, 0.0, 0.0])
        bend = (x * (cells["n"].to_numpy() * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3)
        weights = weights + np.clip(np.linalg.solve(bend, slope), -1, 1)
    return weights


def toxicity_scores(docs: DataFrame, labels: DataFrame, learns: Column | None = None, docs_per_label: int = 3000,
                    windows_per_doc: int = 4) -> DataFrame:
    """(doc_id, score) for each row of ``docs`` (doc_id, text); higher means that label 1 is likelier.

    Learns from ``labels`` (doc_id, toxic) that aren't null and for which
    ``learns`` holds.  The network sees at most ``docs_per_label`` documents of
    either label; a quarter of the labelled ones calibrate it instead.  Only the text is used.  A
    null or empty text has one window without words.
    """
    docs = id_and_text(docs)
    known = labels.where(F.col("toxic").isNotNull() & (F.lit(True) if learns is None else learns)).select("doc_id", F.col("toxic").cast("long").alias("y"))
    calibrates = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    sample = training_windows(docs, known.where(~calibrates), docs_per_label, windows_per_doc)
    found = highest_windows(docs, train_network(sample["window"].tolist(), sample["y"].to_numpy()))
    weights = calibrate(found, known.where(calibrates))
    logit = sum((F.lit(float(w)) * term for w, term in zip(weights, _terms(F.col("top"), F.col("windows"), F.ln))), F.lit(0.0))
    return found.select("doc_id", (1 / (1 + F.exp(-logit))).alias("score"))


def run_toxicity_scores(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Toxicity of all documents, learnt from four fifths of the labels."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    scores = toxicity_scores(docs, labels, ~held_out(F.col("doc_id")))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
