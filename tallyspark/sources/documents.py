"""Folders of documents: text extraction, copies and generated outputs.

Files are read as ``binaryFile`` rows (one row per file, content as bytes).
UTF-8 text is decoded natively; a file that is not valid UTF-8 goes to the
caller's extractor (PDF or office formats) inside ``mapInPandas``, and any
failure becomes an ``error`` value on that row instead of failing the job.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.session import ship_package

#: XML namespace of a Word document's text.
_WORD = "{http://schemas.openxmlformats.org/wordprocessingml/2006/main}"

DOCUMENT_SCHEMA = T.StructType([
    T.StructField("doc_id", T.StringType()), T.StructField("name", T.StringType()),
    T.StructField("path", T.StringType()), T.StructField("text", T.StringType()),
    T.StructField("error", T.StringType()),
])


def binary_files(spark: SparkSession, folder: str, glob: str | None = None) -> DataFrame:
    reader = spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(folder)


def stored_files(table: DataFrame, key: str = "update_id") -> DataFrame:
    """Files kept in a table (key, file_name, content) as rows of ``binary_files``.

    The path is the key and the name, so it stays the same from run to run and
    tells files of the same name apart.
    """
    return table.select(F.concat_ws("/", F.col(key).cast("string"), "file_name").alias("path"),
                        F.lit(None).cast("timestamp").alias("modificationTime"),
                        F.octet_length("content").cast("long").alias("length"), "content")


def docx_text(content: bytes, name: str = "") -> str:
    """The paragraphs of a Word document, one a line."""
    with zipfile.ZipFile(io.BytesIO(content)) as parts:
        body = ElementTree.fromstring(parts.read("word/document.xml"))
    return "\n".join("".join(t.text or "" for t in p.iter(f"{_WORD}t")) for p in body.iter(f"{_WORD}p"))


def read_documents(files: DataFrame, extractor: Callable[[bytes, str], str] | None = None) -> DataFrame:
    """(doc_id, name, path, text, error) for every file row of ``binary_files``.

    Without an ``extractor``, Word documents are read and PDF files get an error.
    """
    ship_package(files.sparkSession)
    name = F.regexp_extract("path", r"([^/]+)$", 1)
    decoded = F.try_validate_utf8(F.col("content").cast("string"))
    staged = files.select(F.sha2(F.col("path"), 256).alias("doc_id"), name.alias("name"), "path",
                          "content", F.when(~decoded.startswith("%PDF-"), decoded).alias("text"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            texts, errors = [], []
            for nm, content, text in zip(pdf["name"], pdf["content"], pdf["text"]):
                if text is not None:
                    texts.append(text)
                    errors.append(None)
                    continue
                extract = extractor or (docx_text if nm.lower().endswith(".docx") else None)
                if extract is None:
                    texts.append(None)
                    errors.append(f"no extractor for {nm}")
                    continue
                try:
                    texts.append(extract(bytes(content), nm))
                    errors.append(None)
                except Exception as exc:
                    texts.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pd.DataFrame({"doc_id": pdf["doc_id"], "name": pdf["name"], "path": pdf["path"],
                                "text": texts, "error": errors})

    return staged.mapInPandas(run, DOCUMENT_SCHEMA)


def archive_files(files: DataFrame, path: str, suffix: str = " copy") -> str:
    """Keep a renamed copy of every file as rows (name + suffix, content) in a Parquet folder."""
    name = F.regexp_extract("path", r"([^/]+)$", 1)
    files.select(F.concat(name, F.lit(suffix)).alias("name"), "content", "modificationTime") \
         .write.mode("append").parquet(path)
    return path


def write_text_outputs(df: DataFrame, name_col: str, content_col: str, path: str,
                       suffix: str = " review") -> str:
    """Store one generated text per input under the original name plus a suffix."""
    df.select(F.concat(F.col(name_col), F.lit(suffix)).alias("name"),
              F.col(content_col).alias("content")).write.mode("append").parquet(path)
    return path


def document_stream(spark: SparkSession, folder: str, glob: str | None = None) -> DataFrame:
    """New files in ``folder`` as a stream of ``binaryFile`` rows (path, modificationTime,
    length, content); start it with a one-minute processing-time trigger to poll."""
    schema = T.StructType([
        T.StructField("path", T.StringType()), T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()), T.StructField("content", T.BinaryType()),
    ])
    reader = spark.readStream.format("binaryFile").schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(folder)


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Header-named CSV as all-string columns; quoted commas, doubled quotes and line
    breaks inside quotes are kept, and missing values become empty strings."""
    df = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
               .option("inferSchema", False).csv(path))
    return df.fillna("")
