"""Sales KPIs against reference SQL and hand-built edge cases."""

from decimal import Decimal

import pytest

from compare import assert_matches_sql
from tallyspark.plans import sales


@pytest.mark.parametrize("job,sql", [
    (sales.run_count_leads, sales.COUNT_LEADS_SQL),
    (sales.run_aggregate_orders, sales.AGGREGATE_ORDERS_SQL),
    (sales.run_attribute_orders, sales.ATTRIBUTE_ORDERS_SQL),
    (sales.run_manager_stats, sales.MANAGER_STATS_SQL),
])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_sales_jobs_match_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


def test_manager_stats_edge_cases(spark):
    leads = spark.createDataFrame(
        [("1", "a@x", "A"), ("2", "b@x", None), ("3", "c@x", ""), ("4", "d@x", " A "),
         ("5", "a@x", "B"), ("6", "e@x", "Idle")],
        "lead_id string, lead_email string, manager string")
    orders = spark.createDataFrame(
        [("o1", "a@x", "10.50", None), ("o2", "a@x", "abc", "Z"), ("o3", "zz@x", "5", "W"),
         ("o4", "d@x", " 7 ", None), ("o5", None, "1 200", "")],
        "id string, lead_email string, total_sum string, manager string")
    got = {r.manager: r for r in sales.manager_stats(leads, orders).collect()}
    # a@x resolves to lead 5 (greatest id), manager B; both orders count.
    assert got["B"].full_sum == Decimal("10.50") and got["B"].conversion == 2.0
    assert got["A"].full_sum is None and got["A"].fire == "Yes"
    assert got[" A "].full_sum == Decimal("7.00")
    # Unknown covers null and empty managers; the walk-in order labelled '' adds 0.
    assert got["Unknown"].full_sum == Decimal("0.00")
    assert got["Unknown"].conversion == 0.5
    assert got["Idle"].fire == "Yes"
    assert sum(r.fire == "Yes" for r in got.values()) == 3
    assert "W" not in got
