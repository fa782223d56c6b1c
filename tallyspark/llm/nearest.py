"""Nearest neighbours of a query set by cosine, as a block matrix join.

Vectors are packed into blocks, and every block of queries meets every block of
candidates once.  A tile's products are taken over 8-bit copies of the vectors;
each product lies within a known error of the true cosine, so only pairs that
can still be among the nearest are computed again from the original values.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.common import read_table, staged

_FOUND = "query_id long, vec_id long, score double"


def quantised(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit copies of the unit vectors, their scales, and the length of what each copy is off by."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scale = np.abs(unit).max(axis=1, keepdims=True) / 127
    codes = np.rint(unit / scale).astype(np.int8)
    return codes, scale[:, 0], np.linalg.norm(unit - codes * scale, axis=1)


def tile_top_k(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> list[tuple]:
    """(query_id, vec_id, score) of the ``k`` nearest in one tile, by the true cosine; ties to smaller ids."""
    (a, a_scale, a_off), (b, b_scale, b_off) = quantised(queries), quantised(vectors)
    wide = np.float32 if queries.shape[1] * 127 * 127 < 1 << 24 else np.float64  # sums of products stay exact
    b_wide = b.astype(wide).T
    norms, found = np.linalg.norm(vectors, axis=1), []
    for at in range(0, len(a), 256):
        near = (a[at:at + 256].astype(wide) @ b_wide) * (a_scale[at:at + 256, None] * b_scale)
        off = a_off[at:at + 256, None] + (1 + a_off[at:at + 256, None]) * b_off + 1e-6
        near[query_ids[at:at + 256, None] == ids] = -np.inf
        low = near - off
        floor = np.partition(low, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(near), -np.inf)
        for i, (row, least) in enumerate(zip(near + off, floor), at):
            left = np.flatnonzero((row >= least) & (row > -np.inf))
            score = (vectors[left] * queries[i]).sum(axis=1) / (norms[left] * np.linalg.norm(queries[i]))
            best = np.lexsort((ids[left], -score))[:k]
            found += zip([int(query_ids[i])] * len(best), ids[left][best].tolist(), score[best].tolist())
    return found


def _usable(vector: Column) -> Column:
    """Not null, no null or non-finite component, not all zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    return vector.isNotNull() & ~bad & F.exists(vector, lambda x: x != 0)


def _blocks(rows: DataFrame, count: int, name: str) -> DataFrame:
    """Rows (vec_id, embedding) packed into ``count`` blocks per vector size."""

    def pack(table: pa.Table) -> pa.Table:
        flat = table.column("embedding").combine_chunks().flatten().to_numpy().astype("<f8")
        return pa.table({"dim": table.column("dim")[:1], name: table.column(name)[:1],
                         f"{name}_ids": [table.column("vec_id").to_numpy().astype("<i8").tobytes()], f"{name}_data": [flat.tobytes()]})

    return (rows.withColumn("dim", F.size("embedding")).withColumn(name, F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int"))
            .groupBy("dim", name).applyInArrow(pack, f"dim int, {name} int, {name}_ids binary, {name}_data binary"))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5, block_rows: int = 4096) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` (vec_id, embedding) for each row where ``is_query`` holds.

    Returns query_id, rank, vec_id and score.  A query isn't its own candidate;
    only vectors of equal size are compared.  Unusable vectors (null, zero, or
    with null or non-finite components) take no part.  Vector ids are unique.
    """
    usable = staged(vectors.where(_usable(F.col("embedding"))).select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), F.coalesce(is_query, F.lit(False)).alias("is_query")), "nearest")
    size = usable.agg(F.count("*").alias("n"), F.count_if("is_query").alias("q")).first()
    n_blocks, q_blocks = -(-size.n // block_rows) or 1, -(-size.q // block_rows) or 1
    # Each pair of blocks has a key of its own: one row of either side.
    queries = _blocks(usable.where("is_query"), q_blocks, "q").withColumn("c", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
    candidates = _blocks(usable, n_blocks, "c").withColumn("q", F.explode(F.sequence(F.lit(0), F.lit(q_blocks - 1))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(batch.num_rows)):
            read = lambda key, kind: np.frombuffer(row[key], kind)
            found = tile_top_k(read("q_ids", "<i8"), read("q_data", "<f8").reshape(-1, row["dim"]),
                               read("c_ids", "<i8"), read("c_data", "<f8").reshape(-1, row["dim"]), k)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), (pa.int64(), pa.int64(), pa.float64()))],
                                                 names=["query_id", "vec_id", "score"])

    def merge(found: pd.DataFrame) -> pd.DataFrame:
        best = heapq.nsmallest(k, zip(-found["score"], found["vec_id"]))
        return pd.DataFrame({"query_id": found["query_id"].iloc[0], "rank": range(1, len(best) + 1),
                             "vec_id": [i for _, i in best], "score": [-s for s, _ in best]})

    # Spark's size estimate leaves out the copies that explode makes, so it would broadcast them all through its driver.
    tiles = candidates.hint("merge").join(queries.hint("merge"), ["dim", "q", "c"])
    return (tiles.mapInArrow(search, _FOUND).groupBy("query_id")
            .applyInPandas(merge, "query_id long, rank int, vec_id long, score double"))


def run_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
