"""Best-fit packing of documents into sequences of a fixed number of tokens.

The plan is made over a histogram of lengths, so its size depends on the
sequence length alone.  Documents of one length are interchangeable: each takes
the planned place that its rank within its length names.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.llm.common import id_and_text, read_table, staged, tokenizer_file
from tallyspark.llm.encoding import worker_encoder

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, block int, rank_in_block long"


@dataclass(frozen=True)
class Plan:
    """Runs of places, by length and first rank.

    Rank ``first_rank + i`` of ``length`` goes to sequence
    ``first_sequence + i // per_sequence``, as its item number ``i % per_sequence``
    from ``offset`` on.
    """

    key: np.ndarray
    first_sequence: np.ndarray
    per_sequence: np.ndarray
    offset: np.ndarray
    sequences: int


def _key(length: np.ndarray, rank: np.ndarray) -> np.ndarray:
    return (np.asarray(length, np.int64) << 44) | np.asarray(rank, np.int64)


def plan_best_fit(counts: dict[int, int], capacity: int) -> Plan:
    """Best-fit decreasing over ``counts`` (length to number of pieces).

    Longest lengths come first; each goes where the least room that still
    holds it is left.  All sequences with equal room are filled as one run.
    """
    room: dict[int, list[tuple[int, int]]] = {}
    mask = sequences = 0
    runs = []
    for length in sorted((n for n, c in counts.items() if c), reverse=True):
        if not 0 < length <= capacity:
            raise ValueError(f"length {length} doesn't fit sequences of {capacity}")
        left, rank = counts[length], 0
        while left:
            fits = mask >> length
            if fits:
                free = (fits & -fits).bit_length() - 1 + length
                first, n = room[free].pop()
                if not room[free]:
                    mask ^= 1 << free
            else:
                free, first = capacity, sequences
                n = -(-left // (capacity // length))
                sequences += n
            each = free // length
            full, rest = divmod(min(left, n * each), each)
            placed = full * each + rest
            runs.append((length, rank, first, each, capacity - free))
            for at, many, used in ((first, full, each), (first + full, int(rest > 0), rest),
                                   (first + full + (rest > 0), n - full - (rest > 0), 0)):
                if many and (now := free - used * length):
                    room.setdefault(now, []).append((at, many))
                    mask |= 1 << now
            left, rank = left - placed, rank + placed
    rows = np.array(sorted(runs), np.int64).reshape(-1, 5)
    return Plan(_key(rows[:, 0], rows[:, 1]), rows[:, 2], rows[:, 3], rows[:, 4], sequences)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1,
                 keep_ids: bool = False) -> DataFrame:
    """Token pieces of ``docs`` (doc_id, text), each with its rank among equal lengths of its block.

    A document is its text's ids and ``end_id``; only one longer than
    ``capacity`` is cut.  A null or empty text gives the end id alone; equal
    rows are separate documents.  ``keep_ids`` adds the ids themselves.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, block = worker_encoder(tokenizer), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part, rows, ids_out = batch.slice(at, 1000), [], []
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    ids = np.append(encoder.ids(text), end_id).astype("<u4")
                    for piece, start in enumerate(range(0, len(ids), capacity)):
                        own = ids[start:start + capacity]
                        rows.append((doc_id, piece, start, len(own), zlib.crc32(own.tobytes()), block, seen[len(own)]))
                        seen[len(own)] += 1
                        if keep_ids:
                            ids_out.append(own.astype(np.int32))
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
                yield pa.RecordBatch.from_arrays(columns + [pa.array(ids_out, pa.list_(pa.int32()))] * keep_ids,
                                                 names=names)

    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
    schema = _PIECES + ", ids array<int>" * keep_ids
    names = [field.split()[0] for field in schema.split(", ")]
    return id_and_text(docs).mapInArrow(cut, schema)


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; the table must be stored, as it is read twice.

    Only the histogram (a row per length) comes to the driver.  An empty table
    gives an empty result.
    """
    counts = pieces.groupBy("length", "block").agg(F.count("*").alias("n"))
    histogram = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = plan_best_fit(histogram, capacity)
    before = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("length", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        run = np.searchsorted(plan.key, _key(length, rank), "right") - 1
        i = rank.to_numpy() - (plan.key[run] & ((1 << 44) - 1))
        return pd.DataFrame({"sequence_id": plan.first_sequence[run] + i // plan.per_sequence[run],
                             "offset": plan.offset[run] + i % plan.per_sequence[run] * length.to_numpy()})

    ranked = pieces.join(bases, ["length", "block"])
    own = [c for c in pieces.columns if c not in ("block", "rank_in_block")]
    return (ranked.withColumn("place", place("length", F.col("base") + F.col("rank_in_block")))
            .select(*own, "place.sequence_id", "place.offset"))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1,
                   keep_ids: bool = False) -> DataFrame:
    """Every document of ``docs`` packed: one row per piece with its place in a sequence."""
    return pack(staged(token_pieces(docs, tokenizer, capacity, end_id, keep_ids), "packing"), capacity)


def run_pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of all documents in sequences of 4096 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
