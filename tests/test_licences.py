"""Licence-desk jobs against reference SQL, plus hand-built edge cases."""

from decimal import Decimal

import pytest

from builders import texts as text_updates
from compare import assert_matches_sql
from tallyspark.plans import licences as L
from tallyspark.plans import licences_sql as S

CASES = [
    (L.run_user_vms_detail, S.USER_VMS_DETAIL_SQL),
    (L.run_orphan_vms, S.ORPHAN_VMS_SQL),
    (L.run_user_stats, S.USER_STATS_SQL),
    (L.run_license_usage, S.LICENSE_USAGE_SQL),
    (L.run_idle_vms, S.IDLE_VMS_SQL),
    (L.run_resource_advice, S.RESOURCE_ADVICE_SQL),
    (L.run_price_vm_software, S.PRICE_VM_SOFTWARE_SQL),
    (L.run_table_counts, S.TABLE_COUNTS_SQL),
    (L.run_route_licence_commands, S.ROUTE_LICENCE_COMMANDS_SQL),
    (L.run_lookup_request_users, S.LOOKUP_REQUEST_USERS_SQL),
    (L.run_list_user_vms, S.LIST_USER_VMS_SQL),
    (L.run_search_user_vms, S.SEARCH_USER_VMS_SQL),
    (L.run_delete_vm_requests, S.DELETE_VM_REQUESTS_SQL),
    (L.run_create_vm_requests, S.CREATE_VM_REQUESTS_SQL),
    (L.run_licence_optimization_report, S.LICENCE_OPTIMIZATION_REPORT_SQL),
    (L.run_delete_users_cascade, S.DELETE_USERS_CASCADE_SQL),
    (L.run_licence_limit_breaches, S.LICENCE_LIMIT_BREACHES_SQL),
    (L.run_software_usage, S.SOFTWARE_USAGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_licence_jobs_match_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


def test_search_term_wildcards_and_backslash(spark):
    users = spark.createDataFrame([(1, 100, 3)], "user_id long, telegram_id long, license_limit int")
    vms = spark.createDataFrame(
        [(1, 1, "Alpha%1"), (2, 1, "alphaX1"), (3, 1, "a\\b"), (4, 1, "ПРОД-сервер"), (12, 2, "x")],
        "vm_id long, user_id long, vm_name string")
    vms = vms.selectExpr("*", "'active' as status", "cast(1 as decimal(10,2)) as monthly_cost",
                         "cast(1 as smallint) as cpu_usage_avg", "cast(1 as smallint) as ram_usage_avg",
                         "current_date() as created_at")
    texts = [(1, "/vmdetails alpha%1"), (2, "/vmdetails A_PHA"), (3, "/vmdetails a\\b"),
             (4, "/vmdetails прод"), (5, "/vmdetails 12"), (6, "/vmdetails"), (7, "/vmdetails 2")]
    updates = text_updates(spark, "licence", [(u, 100, 1, t) for u, t in texts])
    got = sorted((r.update_id, r.vm_id) for r in L.search_user_vms(updates, users, vms).collect())
    # '%' is a wildcard: 'alpha%1' matches both names; '_' matches one character;
    # the backslash is literal; case folding covers Cyrillic; vm 12 belongs to another user.
    assert got == [(1, 1), (1, 2), (2, 1), (2, 2), (3, 3), (4, 4), (7, 2)]


def test_create_vm_limit_and_naming(spark):
    users = spark.createDataFrame([(7, 70, 2), (8, 80, None)],
                                  "user_id long, telegram_id long, license_limit int")
    vms = spark.createDataFrame([(1, 7)], "vm_id long, user_id long")
    catalog = spark.createDataFrame([(1, "office", Decimal("500.00")), (5, "crm", Decimal("5000.00"))],
                                    "software_id short, name string, cost_per_month decimal(10,2)")
    texts = [(1234567, 70, 10, "/createvm 5, 1, 5, 99"), (2, 70, 20, "/createvm 1"),
             (3, 80, 5, "/createvm 42"), (4, 90, 5, "/createvm 1"),
             (5, 80, 6, "/createvm@bot 1,5"), (6, 80, 7, "/createvm 1"), (7, 80, 8, "/createvm 1")]
    updates = text_updates(spark, "licence", texts)
    got = {r.update_id: r for r in L.create_vm_requests(updates, users, vms, catalog).collect()}
    assert got[1234567].reason == "admitted" and got[1234567].vm_name == "VM-7-234567-CRM"
    assert got[1234567].monthly_cost == Decimal("5500.00")
    assert got[2].reason == "limit_reached"
    assert got[3].reason == "no_software" and got[4].reason == "unknown_user"
    assert [got[i].reason for i in (5, 6, 7)] == ["admitted", "admitted", "admitted"]


def test_created_vms_are_appended_with_kept_ids(spark):
    users = spark.createDataFrame([(7, 70, 5)], "user_id long, telegram_id long, license_limit int")
    vms = spark.createDataFrame([(41, 7, "old", "1", "active")],
                                "vm_id long, user_id long, vm_name string, software_installed string, status string")
    vms = vms.selectExpr("*", "date'2024-01-01' as created_at", "cast(null as timestamp_ntz) as last_active",
                         "cast(0 as smallint) as cpu_usage_avg", "cast(0 as smallint) as ram_usage_avg",
                         "cast(0 as smallint) as usage_hours_week", "cast(0 as smallint) as inactivity_days",
                         "cast(1 as decimal(10,2)) as monthly_cost", "false as alert_sent",
                         "cast(null as timestamp_ntz) as updated_at")
    catalog = spark.createDataFrame([(1, "office", Decimal("500.00")), (5, "crm", Decimal("5000.00"))],
                                    "software_id short, name string, cost_per_month decimal(10,2)")
    updates = text_updates(spark, "licence", [(8, 70, 10, "/createvm 5, 99, 1")])
    decisions = L.create_vm_decisions(updates, users, vms, catalog)
    new = L.new_vm_rows(decisions, vms).collect()
    assert len(new) == 1 and new[0].vm_id == 42 and new[0].software_installed == "5,1"
    assert new[0].status == "active" and new[0].monthly_cost == Decimal("5500.00")
