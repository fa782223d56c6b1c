"""Quality of texts: ridge regression on random Fourier features of document statistics.

Random cosines of the statistics approximate a Gaussian kernel, so a linear fit
on them acts as a kernel machine.  Its normal equations are sums over rows and
are added up by partition; all labelled rows count.  Isotonic calibration turns
the fitted values into probabilities; it learns from values that were fitted
without the row in question.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.common import held_out, id_and_text, read_table, staged
from tallyspark.llm.words import NOT_SPACE, Words, word_slices

#: Kinds of bytes whose share of a text is a statistic.
_KINDS = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r", b"\n", b".,;:'\"-()?", b"!", b"|",
          b"#$%&*+/<=>@[\\]^_`{}~", bytes(range(128, 256))]
_LEVELS = 2000
_PARTS = 5


def text_statistics(words: Words) -> np.ndarray:
    """One row of statistics per text: size, word lengths, repetition and shares of kinds of bytes; zeros if empty."""
    sizes, counts, n = np.diff(words.offsets), words.counts, len(words.counts)
    total, used = np.maximum(sizes, 1), sizes > 0
    columns = [np.log1p(sizes), np.log1p(counts)]
    for kind in _KINDS:
        table = np.zeros(256, np.uint8)
        table[list(kind)] = 1
        share = np.zeros(n)
        if used.any():
            share[used] = np.add.reduceat(table[words.data], words.offsets[:-1][used], dtype=np.int64)
        columns.append(share / total)
    lengths = (words.ends - words.starts).astype(float)
    mean = np.bincount(words.text, lengths, n) / np.maximum(counts, 1)
    hashes = words.hashes()
    order = np.lexsort((hashes, words.text))
    same = (hashes[order][1:] == hashes[order][:-1]) & (words.text[order][1:] == words.text[order][:-1])
    repeated = np.bincount(words.text[order][1:][same], minlength=n)
    spread = np.sqrt(np.maximum(np.bincount(words.text, lengths ** 2, n) / np.maximum(counts, 1) - mean ** 2, 0))
    return np.column_stack([*columns, np.log1p(mean), np.log1p(spread), repeated / np.maximum(counts, 1)])


def document_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, x): the statistics of each whole text."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, words in word_slices(batch, "text", NOT_SPACE):
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(list(text_statistics(words)), pa.list_(pa.float64()))],
                                                 names=["doc_id", "x"])

    return staged(id_and_text(docs).mapInArrow(describe, "doc_id long, x array<double>"), "quality")


@dataclass(frozen=True)
class QualityModel:
    """Centre and scale of the statistics, the random features, their weights, and the calibration steps."""

    centre: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    steps: np.ndarray | None = None

    def features(self, x: np.ndarray) -> np.ndarray:
        waves = np.cos((np.clip((x - self.centre) / self.scale, -8, 8)) @ self.directions + self.phases)
        return np.column_stack([waves * np.sqrt(2 / len(self.phases)), np.ones(len(x))])

    def levels(self, x: np.ndarray) -> np.ndarray:
        """Fitted values on an even scale of whole numbers."""
        return np.clip(np.rint((self.features(x) @ self.weights + 0.5) * _LEVELS / 2), 0, _LEVELS).astype(int)

    def scores(self, x: np.ndarray) -> np.ndarray:
        return self.steps[self.levels(x)]


def isotonic(positives: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """The rising steps closest to ``positives / totals``; empty levels are interpolated."""
    blocks: list[list[float]] = []
    used = np.flatnonzero(totals)
    for level in used:
        blocks.append([positives[level], totals[level], 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    values = np.repeat([(p + 0.5) / (n + 1) for p, n, _ in blocks], [int(k) for *_, k in blocks])
    return np.interp(np.arange(len(totals)), used, np.maximum.accumulate(values))


def _parts(x: np.ndarray) -> np.ndarray:
    """The part of the labelled rows that each row of statistics belongs to; equal rows share one."""
    return np.array([crc32(row.tobytes()) % _PARTS for row in x])


def _sums(rows: DataFrame, of) -> np.ndarray:
    """``of(x, y)`` (an array of fixed shape) added up over all rows, by partition and then in a tree."""

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(of(np.stack(b.column("x").to_numpy(zero_copy_only=False)), b.column("y").to_numpy()) for b in batches if b.num_rows)
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], names=["total"])

    sums = rows.mapInArrow(part, "total binary").rdd.map(lambda r: np.frombuffer(r.total))
    return sums.treeAggregate(0.0, lambda a, b: a + b, lambda a, b: a + b, depth=3)


def train_quality(labelled: DataFrame, n_features: int = 256, ridge: float = 1e-3, seed: int = 7) -> QualityModel:
    """Fit on every row of ``labelled`` (x, y); without rows every text scores one half."""
    moments = _sums(labelled, lambda x, y: np.concatenate([[len(x)], x.sum(0), (x * x).sum(0)]))
    if not isinstance(moments, np.ndarray):
        width = len(_KINDS) + 5
        return QualityModel(np.zeros(width), np.ones(width), np.zeros((width, 1)), np.zeros(1), np.zeros(2), np.full(_LEVELS + 1, 0.5))
    n, (centre, squares) = moments[0], np.split(moments[1:] / moments[0], 2)
    scale, random = np.sqrt(np.maximum(squares - centre ** 2, 1e-8)), np.random.default_rng(seed)
    directions = random.normal(size=(len(centre), n_features)) / (2 * np.sqrt(len(centre)))
    model = QualityModel(centre, scale, directions, random.uniform(0, 2 * np.pi, n_features), np.zeros(n_features + 1))

    width = n_features + 1

    def equations(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        z, part = model.features(x), _parts(x)
        return np.stack([np.column_stack([z[part == k].T @ z[part == k], z[part == k].T @ y[part == k]]) for k in range(_PARTS)]).ravel()

    def solve(system: np.ndarray) -> np.ndarray:
        return np.linalg.solve(system[:, :-1] + ridge * np.eye(width) * max(1.0, n / 1000), system[:, -1])

    systems = _sums(labelled, equations).reshape(_PARTS, width, width + 1)
    total = systems.sum(0)
    # Each row is placed by weights that were fitted without it or its copies.
    others = [replace(model, weights=solve(total - own)) for own in systems]

    def steps(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        part, levels = _parts(x), np.zeros(len(x), int)
        for k, other in enumerate(others):
            levels[part == k] = other.levels(x[part == k])
        return np.concatenate([np.bincount(levels, w, _LEVELS + 1) for w in (y, np.ones(len(y)))])

    return replace(model, weights=solve(total), steps=isotonic(*np.split(_sums(labelled, steps), 2)))


def score_quality(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score) for each row of ``statistics``."""

    @F.pandas_udf("double")
    def score(x: pd.Series) -> pd.Series:
        return pd.Series(model.scores(np.stack(x)) if len(x) else [], dtype=float)

    return statistics.select("doc_id", score("x").alias("score"))


def quality_scores(docs: DataFrame, labels: DataFrame, learns: Column | None = None) -> DataFrame:
    """(doc_id, score) for each row of ``docs``; higher means that label 1 is likelier.

    Learns from ``labels`` (doc_id, quality) that aren't null and for which
    ``learns`` holds.  Only the text is used.  Null and empty texts are scored
    like any other, by statistics that are all zero.
    """
    statistics = document_statistics(docs)
    known = labels.where(F.col("quality").isNotNull() & (F.lit(True) if learns is None else learns)).select("doc_id", F.col("quality").cast("double").alias("y"))
    model = train_quality(staged(statistics.join(known, "doc_id").select("x", "y"), "quality"))
    return score_quality(statistics, model)


def run_quality_scores(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Quality of all documents, learnt from four fifths of the labels."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    scores = quality_scores(docs, labels, ~held_out(F.col("doc_id")))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
