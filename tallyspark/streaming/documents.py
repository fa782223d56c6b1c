"""New documents in a drop folder, reviewed as they land.

The folder is polled as a ``binaryFile`` stream (every minute by default);
each micro-batch of new files is archived, graded by the caller's model and
its reviews stored, with the same commit-marker sinks as the other streams so
a replayed batch is not reviewed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.plans.documents import MARKS, review_documents
from tallyspark.session import new_work_dir, pin_utc
from tallyspark.sources.documents import document_stream, read_documents, stored_files
from tallyspark.sources.tables import read_table
from tallyspark.streaming.common import read_batches, read_stream, run_to_end, start, write_batch

CONTRACT_FILES_SCHEMA = T.StructType([
    T.StructField("update_id", T.LongType()), T.StructField("file_name", T.StringType()),
    T.StructField("content", T.BinaryType()),
])


def review_sink(archive_root: str, reviews_root: str, model=None):
    """foreachBatch: archive the batch's files and store one review per readable file."""
    def sink(files: DataFrame, batch_id: int) -> None:
        name = F.regexp_extract("path", r"([^/]+)$", 1)
        write_batch(files.select(F.concat(name, F.lit(" copy")).alias("name"), "content",
                                 "modificationTime"), archive_root, batch_id)
        reviews = review_documents(read_documents(files), model)
        text = F.concat_ws("\n", *[F.format_string(f"{m}: %s", F.col(m)) for m in MARKS],
                           F.format_string("score: %s", F.col("score")), F.col("verdict"))
        write_batch(reviews.select("doc_id", F.concat(F.col("name"), F.lit(" review")).alias("name"),
                                   text.alias("content"), "score"), reviews_root, batch_id)
    return sink


def start_review_stream(spark: SparkSession, folder: str, work_dir: str, model=None,
                        glob: str | None = None, available_now: bool = False):
    return start(document_stream(spark, folder, glob), f"{work_dir}/checkpoint",
                 available_now=available_now,
                 sink=review_sink(f"{work_dir}/archive", f"{work_dir}/reviews", model))


def stored_reviews(spark: SparkSession, work_dir: str) -> DataFrame:
    return read_batches(spark, f"{work_dir}/reviews")


def run_read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text or error of every file that users sent to the contract bot."""
    pin_utc(spark)
    return read_documents(stored_files(read_table(spark, data_dir, "contract_files").distinct()))


def run_review_new_documents(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Review the contract files that landed since the last run with this ``work_dir``; returns all its reviews."""
    work = work_dir or new_work_dir(spark, "document_reviews")
    landed = read_stream(spark, data_dir, CONTRACT_FILES_SCHEMA, "contract_files*.parquet")
    run_to_end(start(stored_files(landed), f"{work}/checkpoint", available_now=True,
                     sink=review_sink(f"{work}/archive", f"{work}/reviews")))
    return stored_reviews(spark, work)
