"""Corpus operators as filters: each takes documents and returns those that stay, with all their columns."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.common import without
from tallyspark.llm.jaccard import Similarity, near_duplicates
from tallyspark.llm.quality import quality_scores
from tallyspark.llm.toxicity import toxicity_scores


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``docs`` without those more likely toxic than ``threshold``."""
    return without(docs, lambda rows: toxicity_scores(rows, labels).where(F.col("score") >= threshold))


def drop_poor(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """``docs`` without those whose chance of good quality is under ``threshold``."""
    return without(docs, lambda rows: quality_scores(rows, labels).where(F.col("score") < threshold))


def drop_near_duplicates(docs: DataFrame, rule: Similarity = Similarity(5, Fraction(4, 5))) -> DataFrame:
    """``docs`` with the first document of each group of near duplicates."""
    return without(docs, lambda rows: near_duplicates(rows, rule).where("doc_id <> component_id"))
