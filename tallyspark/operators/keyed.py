"""Keyed table maintenance on plain Parquet tables.

Parquet has no MERGE, UPDATE or DELETE, so every change is a join that
produces the next snapshot, written to a new folder.  A snapshot is never
written over the path it was read from.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyspark.operators.sequence import row_number_within
from tallyspark.session import ensure_checkpoint_dir


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    For results that are both written and returned (or written twice), so the
    plan behind them runs once, and a lost executor re-reads the checkpoint
    instead of recomputing the plan.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def publish(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write a snapshot to a new folder (fails if it exists) and return the path."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def last_change_per_key(changes: DataFrame, key: list[str], order_by: list[str]) -> DataFrame:
    """The last change per key by ``order_by`` (a partial aggregate, skew-safe)."""
    cols = [c for c in changes.columns if c not in key]
    ordering = F.struct(*[F.col(c) for c in order_by])
    latest = F.max_by(F.struct(*[F.col(c) for c in cols]), ordering)
    return (changes.groupBy(*key).agg(latest.alias("__c"))
                   .select(*key, *[F.col(f"__c.{c}").alias(c) for c in cols]))


def update_by_key(target: DataFrame, changes: DataFrame, key: list[str],
                  order_by: list[str] | None = None) -> DataFrame:
    """Overwrite the supplied columns of matching rows; never insert.

    A change may set a column to NULL, so matched rows take the change's
    value as is rather than ``coalesce``.
    """
    if order_by:
        changes = last_change_per_key(changes, key, order_by)
    changed = [c for c in changes.columns if c in target.columns and c not in key]
    ch = changes.select(*key, *[F.col(c).alias(f"__new_{c}") for c in changed],
                        F.lit(True).alias("__matched"))
    joined = target.join(ch, key, "left")
    matched = F.coalesce(F.col("__matched"), F.lit(False))
    out = joined.select(*[F.when(matched, F.col(f"__new_{c}")).otherwise(F.col(c)).alias(c)
                          if c in changed else F.col(c) for c in target.columns],
                        matched.alias("__matched"))
    return out


def upsert_by_key(target: DataFrame, changes: DataFrame, key: list[str],
                  order_by: list[str] | None = None) -> DataFrame:
    """Replace matching rows, insert new keys, keep untouched rows.

    With ``order_by`` the last change per key wins.  Upserting the same
    changes twice gives the same table.
    """
    if order_by:
        changes = last_change_per_key(changes, key, order_by)
    changes = changes.select(*target.columns)
    kept = target.join(changes.select(*key), key, "left_anti")
    return kept.unionByName(changes)


def append_new(rows: DataFrame, path: str, key: list[str]) -> DataFrame:
    """Append the rows whose key isn't stored at ``path`` yet; returns the whole stored table.

    A rerun with the same rows adds nothing.  Keys are unique in ``rows`` and not null.
    """
    spark = rows.sparkSession
    without_stored(rows, path, key).write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def read_stored(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The table at ``path``, empty where nothing was ever written; any other failure to read raises."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def without_stored(rows: DataFrame, path: str, key: list[str]) -> DataFrame:
    """The rows whose key isn't in the table at ``path``."""
    stored = read_stored(rows.sparkSession, path, StructType([rows.schema[k] for k in key]))
    return rows.join(stored, key, "left_anti").select(*rows.columns)


def revise(table: DataFrame, key: str, values: dict[str, Column], stamp: dict[str, Column]) -> tuple[DataFrame, DataFrame]:
    """Give columns new values, and the ``stamp`` columns theirs only in rows that change by it.

    Returns the table after it and a row (row_key, column_name, old_value,
    new_value) for each value that changed.  Values that stay equal, null ones
    too, count as unchanged.
    """
    changed = {name: ~F.col(name).eqNullSafe(value) for name, value in values.items()}
    touched = reduce(lambda a, b: a | b, changed.values())
    after = table.withColumns(values | {name: F.when(touched, value).otherwise(F.col(name)) for name, value in stamp.items()})
    cells = F.array(*[F.when(changed[name], F.struct(F.lit(name).alias("column_name"), F.col(name).cast("string").alias("old_value"),
                                                     value.cast("string").alias("new_value"))) for name, value in values.items()])
    report = table.where(touched).select(F.col(key).cast("string").alias("row_key"), F.inline(F.array_compact(cells)))
    return after, report


def apply_defaults(df: DataFrame, defaults: dict[str, Column]) -> DataFrame:
    """Add omitted columns with their defaults; a column present with NULLs stays NULL."""
    missing = {c: v for c, v in defaults.items() if c not in df.columns}
    return df.withColumns(missing) if missing else df


def assign_ids(new: DataFrame, existing: DataFrame, id_col: str, order: list[str]) -> DataFrame:
    """Give new rows increasing surrogate keys above the current maximum.

    The numbering is a skew-safe global row number (range partitions plus
    per-partition offsets); only the current maximum, one number, reaches the
    Spark driver.
    """
    current = existing.agg(F.max(id_col)).first()[0] or 0
    numbered = row_number_within(new, [], order, out="__n")
    return numbered.withColumn(id_col, (F.lit(current) + F.col("__n")).cast("bigint")).drop("__n")
