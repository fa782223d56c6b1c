"""Streaming jobs that keep stored tables current: error log, manager KPIs, daily spend.

* ``error_log_stream``: failure payloads are normalised, given new error ids
  above the stored log's largest id, appended, and an alert row is written
  for each one.
* ``manager_kpi_refresh``: new orders update per-(email, manager) order
  aggregates; each trigger recomputes the KPIs from those aggregates and
  the current leads and upserts them by manager.
* ``periodic_spend_stream``: tumbling Moscow-day windows of expenses, emitted
  once each after the watermark (the ledger's longest delay) passes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.time import MOSCOW
from tallyspark.operators.keyed import materialize, upsert_by_key
from tallyspark.operators.sequence import row_number_within, running
from tallyspark.plans.errors import DEFAULT_WORKFLOW, alert_columns, log_rows, normalize_payloads
from tallyspark.plans.sales import merge_order_aggregates, order_aggregates, stats_from_order_aggregates
from tallyspark.session import new_work_dir, pin_utc
from tallyspark.sources.tables import (CRM_ORDERS_SCHEMA, ERROR_PAYLOADS_SCHEMA,
                                       EXPENSE_ENTRIES_SCHEMA, read_table)
from tallyspark.streaming.common import (change_parts, hash_part, landed_path, latest_snapshot, once_per_key, read_batches,
                                         read_latest, read_parts, read_stream, run_to_end, start, write_batch,
                                         write_snapshot)

LOG_COLUMNS = ["payload_id", "error_id", "user_id", "error_message", "error_timestamp", "node_name",
               "error_type", "execution_mode", "workflow_name", "error_stack", "context_data",
               "resolved"]


# ---------------------------------------------------------------- error log

def error_log_sink(stored_max_id: int, log_root: str, alerts_root: str, marks_root: str,
                   workflow_name: str = DEFAULT_WORKFLOW):
    """foreachBatch: normalise, number above the largest id so far, append log and alerts.

    Ids continue from the stored log's largest id (read once when the stream
    starts) and the high-water marks of earlier batches (one row per batch),
    so a replayed batch gets the same ids and overwrites its own folders.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        try:
            logged = read_batches(spark, marks_root, below=batch_id).agg(F.max("max_id")).first()[0]
        except FileNotFoundError:
            logged = None
        base = max(stored_max_id, logged or 0)
        normalized = normalize_payloads(batch)
        numbered = row_number_within(materialize(normalized), [], ["payload_id"], out="__n")
        rows = numbered.withColumn("error_id", (F.lit(base) + F.col("__n")).cast("bigint"))
        write_batch(log_rows(rows, workflow_name).join(rows.select("payload_id", "error_id"),
                                                       "payload_id").select(*LOG_COLUMNS),
                    log_root, batch_id)
        write_batch(rows.select("error_id", "payload_id", *alert_columns(workflow_name)),
                    alerts_root, batch_id)
        write_batch(rows.agg(F.coalesce(F.max("error_id"), F.lit(base)).alias("max_id")),
                    marks_root, batch_id)
    return sink


def start_error_log_stream(spark, folder, work_dir, stored_log: DataFrame, glob=None,
                           available_now=False, max_files_per_trigger=None,
                           workflow_name: str = DEFAULT_WORKFLOW):
    """Log each landed failure payload once with a new id and an alert, under ``work_dir``."""
    raw = read_stream(spark, folder, ERROR_PAYLOADS_SCHEMA, glob, max_files_per_trigger)
    payloads = once_per_key(raw, "payload_id")
    stored_max_id = stored_log.agg(F.max("error_id")).first()[0] or 0
    return start(payloads, f"{work_dir}/checkpoint", available_now=available_now,
                 sink=error_log_sink(stored_max_id, f"{work_dir}/log", f"{work_dir}/alerts",
                                     f"{work_dir}/id_marks", workflow_name))


def run_error_log_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None):
    pin_utc(spark)
    work = work_dir or new_work_dir(spark, "error_log_stream")
    stored = read_table(spark, data_dir, "workflow_errors")
    run_to_end(start_error_log_stream(spark, data_dir, work, stored, "error_payloads.parquet", True))
    return read_batches(spark, f"{work}/log").select(*LOG_COLUMNS)


# ---------------------------------------------------------------- manager KPIs

def kpi_sink(leads_loader, aggregates_root: str, kpi_root: str, k: int = 3):
    """foreachBatch: fold the batch into the order aggregates and upsert the KPIs."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = materialize(order_aggregates(batch))
        change_parts(fresh, hash_part("lead_email", "manager"), aggregates_root, batch_id, merge_order_aggregates)
        aggregates = read_parts(spark, aggregates_root, fresh.schema, batch_id + 1)
        stats = stats_from_order_aggregates(leads_loader(), aggregates, k)
        stored = latest_snapshot(spark, kpi_root, batch_id)
        table = stats if stored is None else upsert_by_key(stored, stats, ["manager"])
        write_snapshot(table, kpi_root, batch_id)
    return sink


def start_manager_kpi_refresh(spark, folder, work_dir, leads_loader, glob=None, available_now=False,
                              max_files_per_trigger=None, k: int = 3):
    """Fold landed orders into order aggregates and upsert the KPI table under ``work_dir/kpi``."""
    orders = read_stream(spark, folder, CRM_ORDERS_SCHEMA, glob, max_files_per_trigger)
    return start(orders, f"{work_dir}/checkpoint", available_now=available_now,
                 sink=kpi_sink(leads_loader, f"{work_dir}/order_aggregates", f"{work_dir}/kpi", k))


def run_manager_kpi_refresh(spark: SparkSession, data_dir: str, work_dir: str | None = None):
    pin_utc(spark)
    work = work_dir or new_work_dir(spark, "manager_kpi_refresh")
    run_to_end(start_manager_kpi_refresh(spark, data_dir, work,
                                         lambda: read_table(spark, data_dir, "crm_leads"),
                                         "crm_orders.parquet", True))
    return read_latest(spark, f"{work}/kpi")


# ---------------------------------------------------------------- daily spend

LEAST_LATENESS_S = 11 * 86400


def longest_delay(entries: DataFrame) -> int:
    """Seconds that an entry's time lies behind the latest one that landed before it, at most.

    Entries land in the order of their files, and within a file row by row.
    """
    landed = entries.select("ts", F.col("_metadata.file_modification_time").alias("file_time"), F.col("_metadata.file_path").alias("file"),
                            F.col("_metadata.row_index").alias("row"))
    behind = running(landed, [], ["file_time", "file", "row"], {"latest": (F.max, "ts")})
    return behind.agg(F.max(F.unix_seconds("latest") - F.unix_seconds("ts"))).first()[0] or 0


def daily_spend_windows(entries: DataFrame, lateness: str = f"{LEAST_LATENESS_S} seconds", tz_offset: str = "21 hours"):
    """Per user and Moscow day: expense sum and count, in event-time tumbling windows.

    Moscow days run from 21:00 UTC (UTC+3, no daylight saving), hence the
    window start offset.
    """
    expenses = (entries.withWatermark("ts", lateness).dropDuplicatesWithinWatermark(["entry_id"])
                .where((F.col("kind") == "expense") & F.col("amount").isNotNull()))
    return (expenses.groupBy("user_id", F.window("ts", "1 day", "1 day", tz_offset).alias("window"))
                    .agg(F.sum("amount").cast("decimal(28,2)").alias("spent"),
                         F.count(F.lit(1)).cast("bigint").alias("entries")))


def _windows_out(df: DataFrame) -> DataFrame:
    return df.select("user_id", F.to_date(F.from_utc_timestamp(F.col("window.start"), MOSCOW))
                     .alias("local_date"), "spent", "entries")


def start_periodic_spend_stream(spark, folder, work_dir, glob=None, available_now=False,
                                max_files_per_trigger=None, lateness: str | None = None):
    """Emit each user's Moscow-day spend once its window closes, to ``work_dir/windows``.

    A window waits for late entries as long as ``lateness``; by default 11 days, or
    the longest delay among the entries landed so far if that is greater.
    """
    entries = read_stream(spark, folder, EXPENSE_ENTRIES_SCHEMA, glob, max_files_per_trigger)
    if lateness is None:
        landed = spark.read.schema(EXPENSE_ENTRIES_SCHEMA).parquet(landed_path(folder, glob))
        lateness = f"{max(LEAST_LATENESS_S, longest_delay(landed) + 1)} seconds"
    return start(daily_spend_windows(entries, lateness), f"{work_dir}/checkpoint",
                 available_now=available_now, path=f"{work_dir}/windows")


def open_windows(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Windows still open in the aggregation state, read with the state data source.

    At the end of a bounded run these are the days the watermark has not yet
    closed; reading them from the checkpoint closes the run without replaying
    any input.
    """
    state = None
    for operator in range(4):
        try:
            candidate = spark.read.format("statestore").option("operatorId", operator).load(checkpoint)
        except Exception:
            break
        if "window" in candidate.schema["key"].dataType.fieldNames():
            state = candidate
            break
    if state is None:
        raise RuntimeError(f"no window aggregation state under {checkpoint}")
    return state.select(F.col("key.user_id").alias("user_id"), F.col("key.window").alias("window"),
                        F.col("value.sum").cast("decimal(28,2)").alias("spent"),
                        F.col("value.count").cast("bigint").alias("entries"))


def run_periodic_spend_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None):
    """Emitted windows plus those still open when the landed entries are exhausted."""
    pin_utc(spark)
    work = work_dir or new_work_dir(spark, "periodic_spend_stream")
    run_to_end(start_periodic_spend_stream(spark, data_dir, work, "expense_entries.parquet", True))
    emitted = spark.read.parquet(f"{work}/windows")
    return _windows_out(emitted).unionByName(_windows_out(open_windows(spark, f"{work}/checkpoint")))
