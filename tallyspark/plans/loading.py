"""Typed load of the licence tables with defaults and constraint checks.

Exports of users, the software catalog and VMs are read with declared
schemas, omitted audit columns take their defaults (an explicit NULL stays
NULL), every constraint is checked before anything is written, and a table is
written whole or not at all, parents (users, catalog) before VMs.

Constraint checks are joins and aggregates: duplicate values are found with a
grouped count (a partial aggregate, so a value repeated a million times is
combined map-side) and flagged back on the rows with a join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.operators.keyed import apply_defaults, publish
from tallyspark.session import new_work_dir, pin_utc
from tallyspark.sources.tables import LICENCE_SCHEMAS, read_table

DEFAULT_AS_OF = "2024-04-01 00:00:00"

# Declared constraints of the three licence tables: primary key, not-null,
# unique (NULLs never collide) and maximum text lengths in code points.
TABLE_SPECS = {
    "users": {
        "source": "license_users",
        "key": "user_id",
        "not_null": ["username"],
        "unique": ["username", "email", "telegram_id"],
        "length": {"username": 100, "full_name": 255, "email": 255, "organization": 255,
                   "license_type": 50},
    },
    "software_catalog": {
        "source": "software_catalog",
        "key": "software_id",
        "not_null": ["name"],
        "unique": [],
        "length": {"name": 100, "category": 50},
    },
    "virtual_machines": {
        "source": "virtual_machines",
        "key": "vm_id",
        "not_null": ["user_id", "vm_name", "created_at"],
        "unique": [],
        "length": {"vm_name": 255, "status": 20},
        "foreign_key": ("user_id", "users", "user_id"),
    },
}


def audit_defaults(table: str, as_of: str = DEFAULT_AS_OF) -> dict[str, Column]:
    """Defaults of columns an export may omit."""
    now = F.lit(as_of).cast("timestamp_ntz")
    common = {"created_at": now, "updated_at": now}
    if table == "users":
        return {**common, "license_type": F.lit("basic"), "license_limit": F.lit(3).cast("int"),
                "registered_at": now}
    if table == "software_catalog":
        return {**common, "cost_per_month": F.lit(0).cast("decimal(10,2)"),
                "resource_weight": F.lit(1).cast("smallint")}
    return {"status": F.lit("active"), "cpu_usage_avg": F.lit(0).cast("smallint"),
            "ram_usage_avg": F.lit(0).cast("smallint"), "usage_hours_week": F.lit(0).cast("smallint"),
            "inactivity_days": F.lit(0).cast("smallint"),
            "monthly_cost": F.lit(0).cast("decimal(10,2)"), "alert_sent": F.lit(False),
            "updated_at": now}


def _duplicated(df: DataFrame, col: str) -> DataFrame:
    """Distinct non-null values of ``col`` that occur more than once."""
    return (df.where(F.col(col).isNotNull()).groupBy(col).count()
              .where(F.col("count") > 1).select(F.col(col).alias(f"__dup_{col}"),
                                                F.lit(True).alias(f"__isdup_{col}")))


def flag_violations(df: DataFrame, table: str, parents: dict[str, DataFrame] | None = None) -> DataFrame:
    """Add ``__rules``: the array of rules each row breaks (empty when none)."""
    spec = TABLE_SPECS[table]
    key = spec["key"]
    flagged = df
    checks: list[Column] = []
    for col in [key] + list(spec["unique"]):
        dup = _duplicated(df, col)
        flagged = flagged.join(dup, flagged[col] == dup[f"__dup_{col}"], "left").drop(f"__dup_{col}")
        hit = F.coalesce(F.col(f"__isdup_{col}"), F.lit(False))
        if col == key:
            checks.append(F.when(hit | F.col(key).isNull(), F.lit("primary_key")))
        else:
            checks.append(F.when(hit, F.lit(f"unique:{col}")))
    for col in spec["not_null"]:
        checks.append(F.when(F.col(col).isNull(), F.lit(f"not_null:{col}")))
    for col, limit in spec["length"].items():
        checks.append(F.when(F.length(F.col(col)) > limit, F.lit(f"length:{col}")))
    if "foreign_key" in spec:
        col, parent_table, parent_col = spec["foreign_key"]
        parent_keys = (parents or {})[parent_table].select(
            F.col(parent_col).alias("__pk")).where(F.col("__pk").isNotNull()).distinct() \
            .withColumn("__has_parent", F.lit(True))
        flagged = flagged.join(parent_keys, flagged[col] == parent_keys["__pk"], "left").drop("__pk")
        checks.append(F.when(F.col(col).isNotNull() & F.col("__has_parent").isNull(),
                             F.lit(f"foreign_key:{col}")))
    rules = F.filter(F.array(*checks), lambda r: r.isNotNull())
    helper = [c for c in flagged.columns if c.startswith("__isdup_") or c == "__has_parent"]
    return flagged.withColumn("__rules", rules).drop(*helper)


def constraint_violations(users: DataFrame, catalog: DataFrame, vms: DataFrame) -> DataFrame:
    """One row per distinct (table, row key, rule) broken in the three tables."""
    inputs = {"users": users, "software_catalog": catalog, "virtual_machines": vms}
    parts = []
    for table, df in inputs.items():
        key = TABLE_SPECS[table]["key"]
        flagged = flag_violations(df, table, {"users": users})
        parts.append(flagged.select(F.lit(table).alias("table_name"),
                                    F.col(key).cast("string").alias("row_key"),
                                    F.explode("__rules").alias("rule")))
    return reduce(DataFrame.unionByName, parts).distinct()


def load_licence_tables(users: DataFrame, catalog: DataFrame, vms: DataFrame, target: str | None,
                        as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Validate and write the three tables; returns (table_name, rows_read, bad_rows, loaded).

    A table is written only when none of its rows breaks a rule, and VMs
    only when users were loaded too.  With ``target`` None nothing is written.
    """
    inputs = {"users": users, "software_catalog": catalog, "virtual_machines": vms}
    typed = {t: apply_defaults(df, audit_defaults(t, as_of)) for t, df in inputs.items()}
    report = []
    for table in ("users", "software_catalog", "virtual_machines"):
        flagged = flag_violations(typed[table], table, {"users": typed["users"]})
        counts = flagged.agg(F.count(F.lit(1)).alias("n"),
                             F.count_if(F.size("__rules") > 0).alias("bad")).first()
        loaded = counts.bad == 0
        if table == "virtual_machines":
            loaded = loaded and report[0][3]
        if loaded and target:
            publish(typed[table], f"{target}/{table}")
        report.append((table, int(counts.n), int(counts.bad), bool(loaded)))
    spark = users.sparkSession
    return spark.createDataFrame(report, "table_name string, rows_read bigint, bad_rows bigint, "
                                         "loaded boolean")


def read_export_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV export with a header bound by position to ``schema``.

    Quoted commas and doubled quotes are handled; a malformed row fails the
    read (all-or-nothing).  An unused ``nullValue`` keeps a quoted empty
    string apart from a missing value.
    """
    return (spark.read.schema(schema)
                 .option("header", True).option("escape", '"').option("multiLine", True)
                 .option("mode", "FAILFAST").option("nullValue", "\u0000")
                 .option("emptyValue", "").csv(path))


def _tables(spark, data_dir):
    pin_utc(spark)
    return (read_table(spark, data_dir, "license_users"), read_table(spark, data_dir, "software_catalog"),
            read_table(spark, data_dir, "virtual_machines"))


def run_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return constraint_violations(*_tables(spark, data_dir))


def run_licence_table_load(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    pin_utc(spark)
    exports = (read_table(spark, data_dir, TABLE_SPECS[table]["source"], schema) for table, schema in LICENCE_SCHEMAS.items())
    return load_licence_tables(*exports, new_work_dir(spark, "licence_tables"), as_of)
