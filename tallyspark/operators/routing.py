"""Two-way routing and branch merging."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_by(df: DataFrame, condition: Column) -> tuple[DataFrame, DataFrame]:
    """Rows where ``condition`` holds, and all the others (NULL counts as false).

    Every row lands in exactly one of the two outputs.
    """
    c = F.coalesce(condition, F.lit(False))
    return df.where(c), df.where(~c)


def union_branches(*dfs: DataFrame) -> DataFrame:
    """Concatenate branches by column name, keeping duplicates; missing columns are NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
