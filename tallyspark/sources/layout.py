"""Storage layouts that let the scans skip data.

* The error log partitioned by UTC day: the 7- and 30-day windows of the
  error statistics become partition filters, so old days are never listed.
* VMs clustered by owner within files: Parquet min/max statistics let
  per-user lookups skip row groups of other users.

Both write to a new folder (the target must not exist) and read back with a
plain ``spark.read.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_errors_by_day(errors: DataFrame, path: str) -> str:
    """Write the error log partitioned by ``error_day`` (UTC date of the error time)."""
    (errors.withColumn("error_day", F.to_date("error_timestamp"))
           .repartition("error_day")
           .write.mode("errorifexists").partitionBy("error_day").parquet(path))
    return path


def within_days(errors_by_day: DataFrame, as_of: str, days: int) -> DataFrame:
    """Rows strictly after ``as_of - days``, with a day predicate the scan can prune on."""
    bound = F.lit(as_of).cast("timestamp_ntz") - F.expr(f"INTERVAL {int(days)} DAYS")
    return errors_by_day.where((F.col("error_day") >= F.to_date(bound)) &
                               (F.col("error_timestamp") > bound))


def write_vms_by_owner(vms: DataFrame, path: str, files: int | None = None) -> str:
    """Write VMs range-partitioned and sorted by ``user_id`` so files hold narrow user ranges."""
    n = files or int(vms.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (vms.repartitionByRange(n, "user_id").sortWithinPartitions("user_id", "vm_id")
        .write.mode("errorifexists").parquet(path))
    return path
