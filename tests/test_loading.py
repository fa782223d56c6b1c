"""Constraint checks and the all-or-nothing table load."""

import tempfile

import pytest

from compare import assert_matches_sql
from tallyspark.plans import licences_sql as S
from tallyspark.plans import loading


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_constraint_violations_match_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(loading.run_constraint_violations(spark, data_dir), data_dir,
                       S.CONSTRAINT_VIOLATIONS_SQL)


def test_load_report_and_writes(spark):
    users = spark.createDataFrame(
        [(1, "ann", "a@x", 10), (2, "bob", "a@x", 20), (3, None, None, None), (4, "x" * 101, None, None)],
        "user_id long, username string, email string, telegram_id long")
    users = users.selectExpr("*", "cast(null as string) as full_name", "'org' as organization",
                             "cast(null as string) as license_type", "cast(null as int) as license_limit")
    catalog = spark.createDataFrame([(1, "office", "apps")],
                                    "software_id short, name string, category string")
    vms = spark.createDataFrame([(10, 1, "vm", "2024-01-01")],
                                "vm_id long, user_id long, vm_name string, created_at string") \
        .selectExpr("vm_id", "user_id", "vm_name", "cast(created_at as date) as created_at")
    target = tempfile.mkdtemp(prefix="load-")
    report = {r.table_name: r for r in loading.load_licence_tables(users, catalog, vms, target).collect()}
    # Users 1 and 2 share an email, 3 lacks a username, 4's name is too long: all four are bad.
    assert (report["users"].rows_read, report["users"].bad_rows, report["users"].loaded) == (4, 4, False)
    assert report["software_catalog"].loaded is True
    # VMs are clean but wait for their parent table.
    assert (report["virtual_machines"].bad_rows, report["virtual_machines"].loaded) == (0, False)
    loaded = spark.read.parquet(f"{target}/software_catalog")
    assert loaded.count() == 1 and "created_at" in loaded.columns
    # An explicit NULL stays NULL: license_type was given (as NULL), so no default applies.
    flagged = loading.flag_violations(users, "users")
    assert flagged.where("user_id = 3").first()["__rules"] == ["not_null:username"]


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_table_load_report_matches_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    users, catalog, vms = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in
                           ("license_users", "software_catalog", "virtual_machines"))
    report = loading.load_licence_tables(users, catalog, vms, None)
    assert_matches_sql(report, data_dir, S.LICENCE_TABLE_LOAD_SQL)


def test_typed_csv_export(spark):
    import os

    from pyspark.sql import types as T
    folder = tempfile.mkdtemp(prefix="export-")
    path = os.path.join(folder, "users.csv")
    # A made-up export: the header names differ from the schema; columns bind by position.
    with open(path, "w", encoding="utf-8") as f:
        f.write('id,login,org\n1,ann,"Acme, Inc."\n2,bob,\n')
    schema = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("username", T.StringType()),
                           T.StructField("organization", T.StringType())])
    rows = sorted(loading.read_export_csv(spark, path, schema).collect())
    assert rows[0] == (1, "ann", "Acme, Inc.") and rows[1][0] == 2 and rows[1][1] == "bob"
    with open(os.path.join(folder, "bad.csv"), "w", encoding="utf-8") as f:
        f.write("id,login,org\nnot-a-number,x,y\n")
    with pytest.raises(Exception):
        loading.read_export_csv(spark, os.path.join(folder, "bad.csv"), schema).collect()


def test_csv_records_are_loaded_or_set_aside(spark):
    """Made-up exports with line breaks and quotes in fields, a short and a long record, and a VM without an owner."""
    from tallyspark.plans.csv_loading import load_csv_exports
    folder = tempfile.mkdtemp(prefix="export-")
    texts = {
        "users": 'user_id,username,license_limit\n1,"ann\r\nlee",3\n2,"say ""hi"", \\",\n3,"cut"\n4,"long",1,2\n5,"x",many\n6,"",1\n6,"twice",1\n',
        "software_catalog": "software_id,name\n1,office\n",
        "virtual_machines": "vm_id,user_id,vm_name,created_at\n7,1,a,2024-01-02\n8,3,b,2024-01-02\n9,2,,2024-01-02\n"}
    columns = {"users": ["user_id", "username", "license_limit"], "software_catalog": ["software_id", "name"],
               "virtual_machines": ["vm_id", "user_id", "vm_name", "created_at"]}
    exports = {}
    for table, text in texts.items():
        with open(f"{folder}/{table}.csv", "w", encoding="utf-8", newline="") as f:
            f.write(text)
        known = [field.split()[0] for field in loading.LICENCE_SCHEMAS[table].split(", ")]
        exports[table] = (f"{folder}/{table}.csv", [c for c in known if c not in columns[table]])
    report = load_csv_exports(spark, exports, f"{folder}/loaded").collect()
    assert sorted((r.table_name, r.row_key, r.reason or "", r.name) for r in report if r.table_name != "software_catalog" and r.row_key not in ("6",)) == [
        ("users", "1", "", "ann\r\nlee"), ("users", "2", "", 'say "hi", \\'), ("users", "3", "malformed", None), ("users", "4", "malformed", None),
        ("users", "5", "malformed", None), ("virtual_machines", "7", "", "a"), ("virtual_machines", "8", "no_owner", None),
        ("virtual_machines", "9", "constraint", None)]
    assert [r.reason for r in report if r.row_key == "6"] == ["constraint"] * 2
    kept = {r.row_key: r.text for r in spark.read.parquet(f"{folder}/loaded/set_aside").collect()}
    assert kept["3"] == '3,"cut"' and kept["8"] == "8,3,b,2024-01-02"
    assert spark.read.parquet(f"{folder}/loaded/virtual_machines").first().status == "active"
