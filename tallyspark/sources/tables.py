"""Readers for the landed tables and their declared schemas.

Batch jobs read Parquet and let Catalyst prune columns and push filters into
the scan.  Streaming jobs need a declared schema, given here for the tables
that are read as streams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder (one Parquet file or folder per table)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Read one table, as ``schema`` if given; column pruning and filter pushdown happen in the plan."""
    return (spark.read.schema(schema) if schema else spark.read).parquet(table_path(data_dir, name))


CHAT_MESSAGE = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("chat", T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("type", T.StringType()),
    ])),
    T.StructField("from", T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("username", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("language_code", T.StringType()),
    ])),
    T.StructField("text", T.StringType()),
    T.StructField("date", T.LongType()),
    T.StructField("document", T.StructType([
        T.StructField("file_id", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("mime_type", T.StringType()),
        T.StructField("file_size", T.LongType()),
    ])),
])

CHAT_CALLBACK = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("from", T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("username", T.StringType()),
    ])),
    T.StructField("chat_instance", T.StringType()),
    T.StructField("data", T.StringType()),
])

# Landed bot updates: exactly one of message and callback_query is set.
CHAT_UPDATES_SCHEMA = T.StructType([
    T.StructField("update_id", T.LongType()),
    T.StructField("bot", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("message", CHAT_MESSAGE),
    T.StructField("callback_query", CHAT_CALLBACK),
])

# Raw failure events from the error trigger.
ERROR_PAYLOADS_SCHEMA = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

# Sales orders as exported from the CRM base.
CRM_ORDERS_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("lead_email", T.StringType()),
    T.StructField("total_sum", T.StringType()),
    T.StructField("manager", T.StringType()),
    T.StructField("created_time", T.TimestampType()),
])

# Budget ledger entries per chat.
EXPENSE_ENTRIES_SCHEMA = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("kind", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("amount", T.DecimalType(18, 2)),
    T.StructField("note", T.StringType()),
])

# Exports of the licence desk, by the table they are loaded into.
LICENCE_SCHEMAS = {
    "users": "user_id long, username string, full_name string, email string, organization string, license_type string, "
             "license_limit int, registered_at timestamp_ntz, telegram_id long, created_at timestamp_ntz, updated_at timestamp_ntz",
    "software_catalog": "software_id short, name string, category string, cost_per_month decimal(10,2), resource_weight short, "
                        "description string, created_at timestamp_ntz, updated_at timestamp_ntz",
    "virtual_machines": "vm_id long, user_id long, vm_name string, software_installed string, status string, created_at date, "
                        "last_active timestamp_ntz, cpu_usage_avg short, ram_usage_avg short, usage_hours_week short, "
                        "inactivity_days short, monthly_cost decimal(10,2), alert_sent boolean, updated_at timestamp_ntz",
}

STREAM_SCHEMAS = {
    "chat_updates": CHAT_UPDATES_SCHEMA,
    "error_payloads": ERROR_PAYLOADS_SCHEMA,
    "crm_orders": CRM_ORDERS_SCHEMA,
    "expense_entries": EXPENSE_ENTRIES_SCHEMA,
}
