"""Loads CSV exports of the licence tables record by record.

A record that is cut short, can't be read as its column's type, breaks a
constraint or lacks its owner is set aside with its original text and the
reason; the others are loaded.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators.keyed import apply_defaults, materialize, publish
from tallyspark.plans.loading import DEFAULT_AS_OF, TABLE_SPECS, audit_defaults, flag_violations
from tallyspark.sources.tables import LICENCE_SCHEMAS

#: Fields are quoted or not, quotes are doubled, backslashes are plain; an empty field is null unless it is quoted.
CSV_FORMAT = {"escape": '"', "multiLine": "true", "nullValue": "\u0000", "emptyValue": ""}


def read_records(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Records of a CSV export with a header, as ``schema``, with their ``text`` and whether they are ``malformed``.

    Spark keeps the text of records that don't fit their schema.  Read as a
    single column, every record of two or more fields keeps its text, which is
    then parsed by the real schema.
    """
    names = [field.split()[0] for field in schema.split(", ")]
    texts = materialize(spark.read.schema("only string, text string").options(**CSV_FORMAT, header="true", columnNameOfCorruptRecord="text").csv(path))
    record = F.from_csv("text", f"{schema}, __text string", {**CSV_FORMAT, "columnNameOfCorruptRecord": "__text"})
    parsed = texts.select(F.coalesce("text", "only").alias("text")).select("text", record.alias("r"))
    return parsed.select(*[F.col(f"r.{name}").alias(name) for name in names], "text", F.col("r.__text").isNotNull().alias("malformed"))


def load_csv_exports(spark: SparkSession, exports: dict[str, tuple[str, list[str]]], target: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Load exports into typed tables under ``target``; returns (table_name, row_key, loaded, reason, name) for every record.

    ``exports`` names for each table the CSV file and the columns that it omits,
    which take their defaults.  Reasons are 'malformed', 'constraint' (among the
    file's well-formed records) and 'no_owner' (a VM without a loaded user).
    Records set aside are kept in ``target``/set_aside.
    """
    reports, aside, users = [], [], None
    for table in ("users", "software_catalog", "virtual_machines"):
        path, omitted = exports[table]
        fields = LICENCE_SCHEMAS[table].split(", ")
        records = materialize(read_records(spark, path, ", ".join(f for f in fields if f.split()[0] not in omitted)))
        empty = {name: F.lit(None).cast(kind) for name, kind in (field.split() for field in fields)}
        typed = apply_defaults(records.where("NOT malformed"), empty | audit_defaults(table, as_of))
        flagged = flag_violations(typed, table, {"users": users})
        broken = F.exists("__rules", lambda rule: ~rule.startswith("foreign_key"))
        reason = F.when(broken, "constraint").when(F.size("__rules") > 0, "no_owner")
        checked = materialize(flagged.withColumn("reason", reason))
        loaded = checked.where("reason IS NULL").select(*[field.split()[0] for field in fields])
        publish(loaded, f"{target}/{table}")
        users = loaded if table == "users" else users
        key, name = TABLE_SPECS[table]["key"], {"users": "username", "software_catalog": "name"}.get(table, "vm_name")
        every = checked.select(key, name, "text", "reason").union(
            records.where("malformed").select(key, name, "text", F.lit("malformed").alias("reason")))
        every = every.select(F.lit(table).alias("table_name"), F.col(key).cast("string").alias("row_key"), F.col("reason").isNull().alias("loaded"),
                             "reason", F.when(F.col("reason").isNull(), F.col(name)).alias("name"), "text")
        reports.append(every.drop("text"))
        aside.append(every.where("NOT loaded").select("table_name", "row_key", "reason", "text"))
    publish(reduce(DataFrame.union, aside), f"{target}/set_aside")
    return reduce(DataFrame.union, reports)
