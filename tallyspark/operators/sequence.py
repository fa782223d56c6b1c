"""Ordered scans within keys that stay balanced when one key holds most rows.

A window ``partitionBy(key).orderBy(...)`` sends every row of a key to one
task.  When one chat, user or day holds a third of a table, that task holds a
third of the table.  The operators here instead:

1. range-partition the rows on ``(keys..., order...)`` so a hot key is cut
   into many partitions, each sorted, and tag every row with its partition
   (``__seg``) and its global position (``__pos``);
2. materialise that tagging once with ``checkpoint()`` in the shared
   checkpoint folder, so that every later branch sees the same positions and
   a lost executor recomputes nothing non-deterministic;
3. summarise each (segment, key) run in a small table (at most one row per
   partition and key) and carry the summary of earlier segments forward.

Each step shuffles balanced data: no group is larger than one range partition.

One path serves every size: the rows are never counted first to choose between
algorithms.  Sorting samples its input, so the part of the input's plan after its
last shuffle runs twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.session import ensure_checkpoint_dir

SEG = "__seg"
POS = "__pos"


def sequenced(df: DataFrame, keys: list[str], order: list[Column | str],
              num_partitions: int | None = None) -> DataFrame:
    """Sort globally by keys then order and tag rows with ``__seg`` and ``__pos``.

    ``order`` together with ``keys`` must be a total order (end it with a
    unique column) so the positions are reproducible.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [F.col(k).asc_nulls_first() for k in keys] + \
        [F.col(o) if isinstance(o, str) else o for o in order]
    tagged = (df.repartitionByRange(n, *sort_cols)
                .sortWithinPartitions(*sort_cols)
                .withColumn(SEG, F.spark_partition_id())
                .withColumn(POS, F.monotonically_increasing_id()))
    return tagged.checkpoint(eager=True)


def _key_match(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def segment_runs(seq: DataFrame, keys: list[str]) -> DataFrame:
    """One row per (segment, key): first position, row count and rows before it.

    ``__before`` counts the key's rows in earlier segments.  The window runs
    over this small table, where a key has at most one row per partition.
    """
    runs = (seq.groupBy(SEG, *keys)
               .agg(F.min(POS).alias("__first"), F.count(F.lit(1)).alias("__cnt")))
    w = (Window.partitionBy(*keys) if keys else Window).orderBy(SEG) \
        .rowsBetween(Window.unboundedPreceding, -1)
    return runs.withColumn("__before", F.coalesce(F.sum("__cnt").over(w), F.lit(0)))


def with_runs(seq: DataFrame, runs: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """Attach per-(segment, key) summary columns to the sequenced rows.

    The summary has one row per segment and key; Spark broadcasts it if its
    measured size allows.
    """
    r = runs.select(SEG, *keys, *cols).alias("r")
    s = seq.alias("s")
    cond = _key_match(s, r, [SEG, *keys])
    return s.join(r, cond, "inner").select("s.*", *[F.col(f"r.{c}") for c in cols])


def row_number_within(df: DataFrame, keys: list[str], order: list[Column | str],
                      out: str = "rn", num_partitions: int | None = None) -> DataFrame:
    """Add the 1-based position of each row within its key, by ``order``.

    Equal to ``row_number().over(partitionBy(keys).orderBy(order))`` without
    gathering a hot key in one task.  With no keys it numbers the whole table.
    """
    seq = sequenced(df, keys, order, num_partitions)
    runs = segment_runs(seq, keys)
    joined = with_runs(seq, runs, keys, ["__first", "__before"])
    return (joined
            .withColumn(out, (F.col("__before") + F.col(POS) - F.col("__first") + 1).cast("long"))
            .drop(SEG, POS, "__first", "__before"))


def previous_values(df: DataFrame, keys: list[str], order: list[Column | str], value: str,
                    n: int, out: str = "previous", num_partitions: int | None = None) -> DataFrame:
    """Add an array of the up to ``n`` previous ``value``s of the same key, oldest first.

    Inside a segment a bounded window frame gives the previous values; rows
    near the start of a segment take the tail carried over from the key's
    earlier segments.  A segment holds at least one row, so the last ``n``
    earlier segments always cover ``n`` rows.
    """
    seq = sequenced(df, keys, order, num_partitions)
    in_seg = Window.partitionBy(SEG, *keys).orderBy(POS)
    local = (seq
             .withColumn("__local", F.collect_list(value).over(in_seg.rowsBetween(-n, -1)))
             .withColumn("__idx", F.row_number().over(in_seg))
             .withColumn("__cnt", F.count(F.lit(1)).over(
                 in_seg.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))))
    # Each segment's last n values, in order.
    tails = (local.where(F.col("__idx") > F.col("__cnt") - n)
                  .groupBy(SEG, *keys)
                  .agg(F.sort_array(F.collect_list(F.struct(F.col(POS), F.col(value).alias("v"))))
                       .alias("__tail")))
    carry_w = Window.partitionBy(*keys).orderBy(SEG).rowsBetween(-n, -1)
    carried = (tails
               .withColumn("__carry", F.flatten(F.collect_list("__tail").over(carry_w)))
               .select(SEG, *keys, F.transform("__carry", lambda x: x["v"]).alias("__carry")))
    joined = with_runs(local, carried, keys, ["__carry"])
    combined = F.concat(F.slice(F.col("__carry"), 1, F.size("__carry")), F.col("__local"))
    # Keep the last n of carry-over plus in-segment values.
    start = F.greatest(F.size(combined) - F.lit(n) + 1, F.lit(1))
    return (joined
            .withColumn(out, F.when(F.col("__idx") > n, F.col("__local"))
                        .otherwise(F.slice(combined, start, F.lit(n))))
            .drop(SEG, POS, "__local", "__idx", "__cnt", "__carry"))


def running(df: DataFrame, keys: list[str], order: list[Column | str], values: dict[str, tuple],
            num_partitions: int | None = None) -> DataFrame:
    """Add running aggregates within each key, from its first row to the current one.

    ``values`` maps a new column to (``F.sum`` or ``F.max``, column name): functions
    that also merge the results of earlier segments.  Null while all values are.
    """
    seq = sequenced(df, keys, order, num_partitions)
    so_far = Window.partitionBy(SEG, *keys).orderBy(POS).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*keys).orderBy(SEG).rowsBetween(Window.unboundedPreceding, -1)
    runs = seq.groupBy(SEG, *keys).agg(*[f(c).alias(f"__{out}") for out, (f, c) in values.items()])
    carried = runs.select(SEG, *keys, *[f(f"__{out}").over(earlier).alias(f"__{out}") for out, (f, _) in values.items()])
    joined = with_runs(seq.withColumns({out: f(c).over(so_far) for out, (f, c) in values.items()}), carried, keys,
                       [f"__{out}" for out in values])
    merge = {F.sum: lambda a, b: F.coalesce(a + b, a, b), F.max: F.greatest}
    return joined.withColumns({out: merge[f](F.col(out), F.col(f"__{out}")) for out, (f, _) in values.items()}) \
                 .drop(SEG, POS, *[f"__{out}" for out in values])
