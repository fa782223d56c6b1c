"""Mixes the sources of a corpus to target shares of words by taking documents whole, some several times.

A source with a target of 1.4 times its words takes every document once and
four tenths of them once more.  Which ones is settled by Pareto order sampling:
each document draws random odds, which are divided by its odds of inclusion, and
the documents that come first are taken until the source has its words.

The order is never sorted as a whole.  Documents are counted into narrow bins of
it; only the bin in which a source reaches its target is looked at one by one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.llm.common import read_table, staged

_WORD = r"[^\x20\x09-\x0D]+"
_BIN_DOCS = 1000


def count_words(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], limit: float) -> DataFrame:
    """Adds ``target`` to ``sizes`` (source, source_size): all words shared by weight, at most ``limit`` times a source's own.

    Sources in code-point order, null last, take ``weights`` in turn.  What a
    source can't take is shared by the others by weight, until none is above.
    """
    in_order = Window.orderBy(F.asc_nulls_last("source"))
    turn = (F.row_number().over(in_order) - 1) % len(weights)
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")).cast("double"))
    # Sources reach their limits in the order of words by weight.  The level of the first that
    # doesn't, with all before it at their limits, is what a unit of weight takes.
    full = limit * F.col("source_size")
    filling = Window.orderBy(full / F.col("weight"), F.asc_nulls_last("source"))
    before, all_rows = filling.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(all_rows) - F.coalesce(F.sum(full).over(before), F.lit(0))
    level = left / F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    levels = weighed.withColumn("level", F.when(level * F.col("weight") <= full, level))
    highest = F.coalesce(F.max("level").over(all_rows), F.lit(float("inf")))
    return levels.select("source", "source_size", "docs", F.least(full, F.col("weight") * highest).alias("target"))


def choose(words: int, sizes: np.ndarray) -> np.ndarray:
    """Which of ``sizes`` to take for ``words`` words: in order, each that still fits; then exchanges that come nearer."""
    taken = np.zeros(len(sizes), bool)
    left = words
    for i, size in enumerate(sizes.tolist()):
        if size <= left:
            taken[i], left = True, left - size
    # One document may be added, or take the place of another.
    while left and not taken.all():
        others = np.flatnonzero(~taken)
        others = others[np.argsort(sizes[others], kind="stable")]
        out = np.append(np.flatnonzero(taken), -1)
        given = np.where(out >= 0, sizes[out], 0)
        after = np.searchsorted(sizes[others], given + left)
        pairs = [(out, others[np.clip(at, 0, len(others) - 1)]) for at in (after - 1, after)]
        out, put = (np.concatenate(x) for x in zip(*pairs))
        rest = left + np.tile(given, 2) - sizes[put]
        best = np.abs(rest).argmin()
        if abs(rest[best]) >= abs(left):
            break
        taken[put[best]], left = True, int(rest[best])
        if out[best] >= 0:
            taken[out[best]] = False
    return taken


def mix_sources(docs: DataFrame, size: Column, weights: tuple[float, ...] = (5, 2, 1), limit: int = 3,
                preference: Column | None = None, seed: int = 0) -> DataFrame:
    """How much of each row of ``docs`` (doc_id, source) a mix takes.

    ``size`` counts a document's words.  Returns doc_id, source, size, source_size,
    target (of the source), copies and taken (copies times size).  A source's taken
    words differ from its target by less than its smallest documents, if it has
    small ones.  Documents of higher ``preference`` (1 if null; above 0) are likelier
    to be among those taken once more.  Equal seeds give equal mixes.

    A null source is a source of its own.  Documents without words get the copies
    that are certain.  Rows equal in doc_id, source and size are taken alike.
    An empty table gives an empty result.
    """
    preferred = F.coalesce(preference.cast("double"), F.lit(1.0)) if preference is not None else F.lit(1.0)
    sized = staged(docs.select("doc_id", "source", size.cast("long").alias("size"), preferred.alias("preference"))
                   .withColumn("draw", F.xxhash64("source", "doc_id", "size", F.lit(seed))), "mixing")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
    times = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = staged(source_targets(sizes, weights, limit).withColumn("certain", F.floor(times)).withColumn("chance", times - F.col("certain")), "mixing")

    uniform = (F.pmod("draw", F.lit(1 << 52)) + 0.5) / float(1 << 52)
    order = uniform / (1 - uniform) / (F.col("chance") / (1 - F.col("chance")) * F.col("preference"))
    bins = F.ceil(F.col("docs") / _BIN_DOCS)
    drawn = (sized.alias("d").join(plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source"))).drop(F.col("p.source"))
             .withColumn("order", F.when(F.col("chance") > 0, order)).withColumn("bin", F.floor(F.col("order") / (1 + F.col("order")) * bins)))

    so_far = Window.partitionBy("source").orderBy("bin")
    wanted = F.round(F.col("target") - F.col("certain") * F.col("source_size")).cast("long")
    filled = (drawn.where("bin IS NOT NULL").groupBy("source", "bin").agg(F.sum("size").alias("words"), F.any_value(wanted).alias("wanted"))
              .withColumn("left", F.col("wanted") - F.sum("words").over(so_far) + F.col("words")))
    last = staged(filled.where("left >= 0 AND left < words").groupBy("source").agg(F.min(F.struct("bin", "left")).alias("last")), "mixing")
    ending = drawn.alias("d").join(last.alias("l"), F.col("d.source").eqNullSafe(F.col("l.source")), "left").drop(F.col("l.source"))

    def fill(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["order", "draw"])
        return rows.loc[choose(int(rows["left"].iloc[0]), rows["words"].to_numpy()), ["draw"]].rename(columns={"draw": "also"})

    also = (ending.where("bin = last.bin").groupBy("source", "draw", "order", F.col("last.left").alias("left")).agg(F.sum("size").alias("words"))
            .groupBy("source").applyInPandas(fill, "also long"))
    once_more = F.coalesce((F.col("bin") < F.col("last.bin")) | F.col("also").isNotNull(), F.lit(False))
    return (ending.join(staged(also, "mixing"), F.col("draw") == F.col("also"), "left")
            .withColumn("copies", F.col("certain") + once_more.cast("long"))
            .select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")))


def run_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents mixed by the words of their sources."""
    return mix_sources(read_table(spark, data_dir, "documents"), count_words(F.col("text")))
