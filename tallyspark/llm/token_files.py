"""Token ids as flat binary files that a training job can memory-map.

Each part has three files: ``.ids`` (unsigned integers, 16 bits wide if the
vocabulary allows, else 32), ``.offsets`` (64-bit starts of its documents and
the end) and ``.docs`` (64-bit document ids).  Parts and the documents in them
ascend by document id; a part's base is the sum of the parts before it.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.llm.common import id_and_text, read_range, read_table, shared_filesystem, staged, tokenizer_file
from tallyspark.llm.encoding import worker_encoder
from tallyspark.session import new_work_dir

_PARTS = "part int, name string, width int, n_docs long, n_tokens long"


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 0) -> DataFrame:
    """Write ``docs`` (doc_id, text) to ``folder``; returns a row per part with its ``base``.

    ``folder`` is on storage that all executors share.  Every attempt of a task
    writes files of its own name, and the returned table names those of the
    attempt that counted.  A null text is empty: its end id alone.  Rows without
    a document id are refused, as the format can't hold them.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = worker_encoder(tokenizer), TaskContext.get().partitionId()
        end, width = np.array([end_id], encoder.dtype).tobytes(), encoder.dtype.itemsize
        fs, path = shared_filesystem(folder)
        fs.create_dir(path, recursive=True)
        name, total, n_docs = f"part-{part:06d}-{uuid.uuid4().hex}", 0, 0
        with (fs.open_output_stream(f"{path}/{name}.ids") as ids, fs.open_output_stream(f"{path}/{name}.docs") as own,
              fs.open_output_stream(f"{path}/{name}.offsets") as offsets):
            offsets.write(np.array([0], "<i8").tobytes())
            for batch in batches:
                if batch.column(0).null_count:
                    raise ValueError("a document has no doc_id")
                own.write(batch.column(0).to_numpy().astype("<i8").tobytes())
                for at in range(0, batch.num_rows, 1000):
                    packed = [encoder.encode(text) + end for text in batch.column(1).slice(at, 1000).to_pylist()]
                    ends = total + np.cumsum([len(x) // width for x in packed])
                    ids.write(b"".join(packed))
                    offsets.write(ends.astype("<i8").tobytes())
                    total = int(ends[-1])
                n_docs += batch.num_rows
        if n_docs:
            yield pa.RecordBatch.from_pylist([{"part": part, "name": name, "width": width, "n_docs": n_docs, "n_tokens": total}],
                                             pa.schema([("part", pa.int32()), ("name", pa.string()), ("width", pa.int32()),
                                                        ("n_docs", pa.int64()), ("n_tokens", pa.int64())]))

    ordered = id_and_text(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    parts = staged(ordered.mapInArrow(write, _PARTS), "token_files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row per part
    return parts.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_files(parts: DataFrame, folder: str) -> DataFrame:
    """A row per stored document: doc_id, start among all ids, n_tokens and the crc32 of its 32-bit ids."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = shared_filesystem(folder)
        for part in (row for batch in batches for row in batch.to_pylist()):
            stem, width = f"{path}/{part['name']}", part["width"]
            with (read_range(fs, f"{stem}.ids") as ids, read_range(fs, f"{stem}.docs") as own,
                  read_range(fs, f"{stem}.offsets") as offsets):
                starts = np.frombuffer(offsets.read(), "<i8")
                doc_ids = np.frombuffer(own.read(), "<i8")
                for at in range(0, len(doc_ids), 5000):
                    edges = starts[at:at + 5001]
                    crcs = [zlib.crc32(np.frombuffer(ids.read(int(n) * width), f"<u{width}").astype("<u4").tobytes())
                            for n in np.diff(edges)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(doc_ids[at:at + 5000]), pa.array(part["base"] + edges[:-1]), pa.array(np.diff(edges)),
                         pa.array(crcs, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    spread = parts.repartition(F.col("part"))
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def run_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and describe each from what the files hold."""
    docs = read_table(spark, data_dir, "documents")
    folder = new_work_dir(spark, "token_ids")
    return read_token_files(write_token_files(docs, tokenizer_file("byte_bpe_50k.json"), folder), folder)
