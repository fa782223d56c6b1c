"""Review of new documents: archive a copy, grade with a model, store the review.

A caller-supplied model gives four five-point marks (structure, argument,
language, style) and a one-paragraph verdict as JSON.  Spark parses the JSON
and computes the mean; a missing mark or one outside 1..5 makes the mean NULL.
"""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.operators.inference import generate
from tallyspark.sources.documents import (archive_files, binary_files, read_documents,
                                          write_text_outputs)

MARKS = ["structure", "argument", "language", "style"]
REVIEW_SCHEMA = T.StructType([T.StructField(m, T.IntegerType()) for m in MARKS] +
                             [T.StructField("verdict", T.StringType())])
RUBRIC = ("Grade the document from 1 to 5 for structure, argument, language and style, and give a "
          "one-paragraph verdict. Answer as JSON.")


def heuristic_grader(prompts: pd.Series) -> pd.Series:
    """Offline stand-in grader from simple text statistics; for testing the job only."""
    out = []
    for p in prompts:
        text = (p or "").partition("\n---\n")[2]
        paragraphs = max(1, len([x for x in re.split(r"\n\s*\n|\n", text) if x.strip()]))
        tokens = text.split()
        avg = sum(map(len, tokens)) / len(tokens) if tokens else 0
        sentences = max(1, len(re.findall(r"[.!?]", text)))

        def clamp(x):
            return int(min(5, max(1, round(x))))

        marks = {"structure": clamp(paragraphs / 2), "argument": clamp(sentences / 10),
                 "language": clamp(avg - 2), "style": clamp(len(set(tokens)) / max(1, len(tokens)) * 5)}
        marks["verdict"] = f"{len(tokens)} words in {paragraphs} paragraphs."
        out.append(json.dumps(marks))
    return pd.Series(out, dtype=object)


def rubric_score(review: Column) -> Column:
    """Mean of the four marks; NULL when a mark is missing or outside 1..5."""
    marks = [review[m] for m in MARKS]
    ok = F.lit(True)
    for m in marks:
        ok = ok & F.coalesce(m.between(1, 5), F.lit(False))
    return F.when(ok, (marks[0] + marks[1] + marks[2] + marks[3]) / F.lit(4.0))


def review_documents(docs: DataFrame, model=None) -> DataFrame:
    """(doc_id, name, marks..., score, verdict, error) for every readable document."""
    readable = docs.where(F.col("text").isNotNull()).drop("error")
    prompt = F.concat(F.lit(RUBRIC), F.lit("\n---\n"), F.col("text"))
    graded = generate(readable, prompt, model or heuristic_grader, output="raw")
    parsed = graded.withColumn("__r", F.from_json("raw", REVIEW_SCHEMA))
    return parsed.select("doc_id", "name", *[F.col(f"__r.{m}").alias(m) for m in MARKS],
                         rubric_score(F.col("__r")).alias("score"),
                         F.col("__r.verdict").alias("verdict"), "error")


def review_new_documents(spark: SparkSession, folder: str, archive_path: str, reviews_path: str,
                         model=None, glob: str | None = None) -> DataFrame:
    """Archive every file, review the readable ones and store '<name> review' texts."""
    files = binary_files(spark, folder, glob)
    archive_files(files, archive_path)
    reviews = review_documents(read_documents(files), model)
    text = F.concat_ws("\n", *[F.format_string(f"{m}: %s", F.col(m)) for m in MARKS],
                       F.format_string("score: %s", F.col("score")), F.col("verdict"))
    stored = reviews.withColumn("review_text", text)
    write_text_outputs(stored, "name", "review_text", reviews_path)
    return spark.read.parquet(reviews_path)
