"""Reports that follow users, managers and topics over time."""

import pytest
from tallyspark.plans import  sales, trends
from tallyspark.sources.tables import read_table


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_last_week_of_a_manager_equals_the_manager_stats(spark, request, which):
    data_dir = request.getfixturevalue(which)
    last = {}
    for r in sales.run_manager_trend(spark, data_dir).orderBy("week").collect():
        last[r.manager] = (r.full_sum, r.conversion)
    stats = {r.manager: (r.full_sum, r.conversion) for r in sales.run_manager_stats(spark, data_dir).collect()}
    assert last == stats


def test_topics_of_a_request():
    assert trends.split_topics(" Rent \n\n--\nrent\nnew laws") == ["Rent", "new laws"]
    assert trends.split_topics("") == []
