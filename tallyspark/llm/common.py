"""What the corpus operators share: tables in, staged tables, files in shared storage."""

from __future__ import annotations

import os
from collections.abc import Callable

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.session import ensure_checkpoint_dir, new_work_dir, ship_package


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A landed Parquet table; also readies the session for jobs that run Python on executors."""
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the id and the text, so that other columns of the input cannot clash; a null text is empty."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def staged(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Later steps read the files, so a lost executor costs a read instead of the
    work before it.
    """
    path = new_work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row_ids(docs: DataFrame) -> DataFrame:
    """``docs`` with a number of its own for each row, ``__row``: its doc_id, unless that is null or repeats.

    Rows without an id of their own are stored once, so that their numbers last.
    """
    shared = staged(docs.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL").select(F.col("doc_id").alias("__shared")), "row_ids")
    own = F.col("doc_id").cast("long")
    if shared.isEmpty():
        return docs.withColumn("__row", own)
    among = docs["doc_id"].eqNullSafe(F.col("__shared"))
    numbered = docs.join(shared, among, "left_semi").withColumn("__row", F.lit(1 << 62) + F.monotonically_increasing_id())
    return docs.join(shared, among, "left_anti").withColumn("__row", own).unionByName(staged(numbered, "row_ids"))


def without(docs: DataFrame, rejects: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``docs`` but for the rows that ``rejects`` names; all columns remain.

    ``rejects`` takes (doc_id, text) with ids that are unique and not null, and
    returns the doc_id of each row to leave out.  So rows that share an id are
    judged one by one.  A label goes to no row whose id others have too.
    """
    rows = with_row_ids(docs)
    gone = rejects(rows.select(F.col("__row").alias("doc_id"), "text")).select(F.col("doc_id").alias("__gone"))
    return rows.join(gone, rows["__row"] == F.col("__gone"), "left_anti").drop("__row")


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all ids that no classifier learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def shared_filesystem(uri: str) -> tuple[pa.fs.FileSystem, str]:
    """The file system of a folder that all executors share, and the folder's path in it."""
    return pa.fs.FileSystem.from_uri(uri if "://" in uri or not uri.startswith("file:") else uri.replace("file:", "file://", 1))


def read_range(fs: pa.fs.FileSystem, path: str):
    """A seekable file; local ones are memory-mapped."""
    return pa.memory_map(path) if isinstance(fs, pa.fs.LocalFileSystem) else fs.open_input_file(path)
