"""Edge cases built by hand: merge law, window bounds, delete outcomes, thresholds."""

import datetime as dt
from decimal import Decimal

from builders import texts
from tallyspark.plans import licences, trends
from tallyspark.sources.chat import bot_messages


def test_delete_outcomes(spark):
    users = spark.createDataFrame([(1, 100), (2, 200)], "user_id long, telegram_id long")
    vms = spark.createDataFrame([(10, 1, "a", Decimal("5.00")), (20, 2, "b", Decimal("7.00"))],
                                "vm_id long, user_id long, vm_name string, monthly_cost decimal(10,2)")
    items = [(1, 100, 1, "/delete 10"), (2, 100, 2, "/delete 20"), (3, 100, 3, "/delete 99"),
             (4, 300, 4, "/delete 10"), (5, 100, 5, "/delete abc"), (6, 100, 6, "/delete 10")]
    got = {r.update_id: (r.success, r.message, r.vm_name, r.monthly_cost) for r in
           licences.delete_vm_requests(texts(spark, "licence", items), users, vms).collect()}
    assert got[1] == (True, "VM deleted", "a", Decimal("5.00"))
    assert got[2] == (False, "Access denied", "b", Decimal("7.00"))
    assert got[3] == (False, "VM not found", None, None)
    assert got[4] == (False, "Access denied", "a", Decimal("5.00"))
    assert got[5] == (False, "VM not found", None, None)
    assert got[6][0] is True                      # a second request for the same VM also succeeds


def test_idle_means_more_than_three_days(spark):
    vms = spark.createDataFrame([(1, 3), (2, 4), (3, None)], "vm_id long, inactivity_days short") \
        .selectExpr("vm_id", "1L as user_id", "'v' as vm_name", "'idle' as status", "inactivity_days",
                    "cast(1 as decimal(10,2)) as monthly_cost")
    assert [r.vm_id for r in licences.idle_vms(vms).collect()] == [2]


def test_topic_score_exactly_at_threshold_is_dropped(spark):
    arts = spark.createDataFrame([(1, dt.date(2024, 3, 24), "a b c", "")],
                                 "article_id long, published_at date, title string, text string")
    # 3 of 5 topic words present gives exactly 0.6, which is not above the threshold.
    assert trends.search_topics(arts, ["a b c d e"]).count() == 0
    assert trends.search_topics(arts, ["a b c d"]).count() == 1


def test_latest_limit_row_wins_even_when_empty(spark):
    from tallyspark.plans import budget
    rows = [(1, 7, "2024-03-01 10:00:00", "limit", None, Decimal("1000.00")),
            (2, 7, "2024-03-02 10:00:00", "limit", None, None),
            (3, 7, "2024-03-05 10:00:00", "expense", "food", Decimal("50.00"))]
    entries = spark.createDataFrame(rows, "entry_id long, user_id long, ts string, kind string, "
                                          "category string, amount decimal(18,2)") \
        .selectExpr("entry_id", "user_id", "cast(ts as timestamp) as ts", "kind", "category", "amount",
                    "cast(null as string) as note")
    got = budget.monthly_budget_status(entries).first()
    assert got.monthly_limit is None and got.over_limit is None and got.spent == Decimal("50.00")
