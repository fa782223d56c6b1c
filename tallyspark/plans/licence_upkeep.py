"""Upkeep of the licence desk's tables: logging refused commands and cleaning typed values."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators.keyed import apply_defaults, assign_ids, materialize, publish, read_stored, revise, without_stored
from tallyspark.plans.errors import DEFAULT_WORKFLOW
from tallyspark.plans.licences import DEFAULT_AS_OF, create_vm_decisions, delete_vm_outcomes
from tallyspark.session import new_work_dir, pin_utc
from tallyspark.sources.chat import licence_requests
from tallyspark.sources.tables import read_table

REJECTED = ("update_id long, error_id long, success boolean, user_id long, error_message string, error_timestamp timestamp_ntz, "
            "node_name string, error_type string, execution_mode string, workflow_name string, context_data string, resolved boolean, "
            "error_stack string, resolved_at timestamp_ntz, notes string")
WHITE_SPACE = " \t\r\n"


def rejected_commands(updates: DataFrame, users: DataFrame, vms: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every /delete and /createvm request that was refused, as an error to log."""
    deletions = delete_vm_outcomes(updates, users, vms).where("NOT success").select(
        "update_id", F.col("message").alias("error_message"), F.lit("Delete VM").alias("node_name"))
    creations = create_vm_decisions(updates, users, vms, catalog).where("NOT admitted").select(
        "update_id", F.col("reason").alias("error_message"), F.lit("Create VM").alias("node_name"))
    requesters = users.where("telegram_id IS NOT NULL").groupBy("telegram_id").agg(F.min("user_id").alias("user_id"))
    asked = licence_requests(updates).join(requesters, "telegram_id", "left").select(
        "update_id", "user_id", F.col("ts").cast("timestamp_ntz").alias("error_timestamp"), F.to_json(F.struct(F.col("text").alias("user_input"))).alias("context_data"))
    return deletions.union(creations).join(asked, "update_id").withColumns(
        {"success": F.lit(True), "error_type": F.lit("validation_error"), "execution_mode": F.lit("normal")})


def log_defaults() -> dict[str, Column]:
    """What a call that logs an error may leave out."""
    none = F.lit(None)
    return {"workflow_name": F.lit(DEFAULT_WORKFLOW), "resolved": F.lit(False), "error_stack": none.cast("string"),
            "resolved_at": none.cast("timestamp_ntz"), "notes": none.cast("string")}


def log_rejected_commands(rejected: DataFrame, errors: DataFrame, path: str) -> DataFrame:
    """Append refused commands to the log kept at ``path`` beside ``errors``; returns what it holds.

    New ids follow the largest id of both.  Each row keeps the update that caused
    it, so a rerun finds its commands logged and adds none.
    """
    spark = rejected.sparkSession
    logged = read_stored(spark, path, REJECTED)
    new = materialize(without_stored(apply_defaults(rejected, log_defaults()), path, ["update_id"]))
    numbered = assign_ids(new, errors.select("error_id").union(logged.select("error_id")), "error_id", ["update_id"])
    numbered.select(*logged.columns).write.mode("append").parquet(path)
    return read_stored(spark, path, REJECTED)


def cleaned(name: str, lower: bool = False) -> Column:
    """A typed value without white space around it, in lower case on request; null stays null."""
    value = F.btrim(F.col(name), F.lit(WHITE_SPACE))
    return F.lower(value) if lower else value


def clean_licence_tables(users: DataFrame, catalog: DataFrame, vms: DataFrame, as_of: str, target: str) -> DataFrame:
    """Write the three tables with clean licence types, statuses and categories; returns the values that changed.

    ``updated_at`` becomes ``as_of`` in changed rows only.  Over the written tables the job finds nothing to change.
    """
    stamp = {"updated_at": F.lit(as_of).cast("timestamp_ntz")}
    jobs = [("users", users, "user_id", {"license_type": cleaned("license_type", lower=True)}),
            ("software_catalog", catalog, "software_id", {"category": cleaned("category")}),
            ("virtual_machines", vms, "vm_id", {"status": cleaned("status", lower=True)})]
    reports = []
    for name, table, key, values in jobs:
        after, report = revise(table, key, values, stamp)
        publish(after, f"{target}/{name}")
        reports.append(report.select(F.lit(name).alias("table_name"), "row_key", "old_value", "new_value"))
    return reduce(DataFrame.union, reports)


def run_rejected_command_log(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Refused VM commands as logged at ``path``, with their error ids."""
    pin_utc(spark)
    updates, users, vms, catalog, errors = (read_table(spark, data_dir, name) for name in (
        "chat_updates", "license_users", "virtual_machines", "software_catalog", "workflow_errors"))
    log = log_rejected_commands(rejected_commands(updates, users, vms, catalog), errors, path or new_work_dir(spark, "rejected_commands"))
    return log.drop("error_stack", "resolved_at", "notes")


def run_licence_cleanup(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, target: str | None = None) -> DataFrame:
    """Values that cleaning changes in the stored tables, whose clean versions go to ``target``."""
    pin_utc(spark)
    tables = (read_table(spark, data_dir, name) for name in ("license_users", "software_catalog", "virtual_machines"))
    return clean_licence_tables(*tables, as_of, target or new_work_dir(spark, "licence_cleanup"))
