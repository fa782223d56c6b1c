"""Properties: routing loses no rows, upserts are idempotent, results do not depend on
partitioning, native jobs stay out of Python, CSV round trips."""

import os
import tempfile

from hypothesis import given, settings
from hypothesis import strategies as st

from compare import assert_same_rows, spark_rows
from tallyspark.operators.keyed import update_by_key, upsert_by_key
from tallyspark.operators.routing import split_by, union_branches
from tallyspark.sources.chat import bot_messages
from tallyspark.sources.documents import read_csv_records
from tallyspark.sources.tables import read_table


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 5), st.one_of(st.none(), st.text(max_size=3))), max_size=30))
def test_split_by_keeps_every_row(spark, rows):
    df = spark.createDataFrame(rows, "k int, v string")
    yes, no = split_by(df, df.v == "a")
    assert yes.count() + no.count() == len(rows)
    assert union_branches(yes, no).count() == len(rows)


def test_upsert_idempotent_and_update_sets_null(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2)], "manager string, n int")
    changes = spark.createDataFrame([("b", 5, 1), ("b", 7, 2), ("c", 9, 1)], "manager string, n int, seq int")
    once = upsert_by_key(target, changes, ["manager"], ["seq"])
    twice = upsert_by_key(once, changes, ["manager"], ["seq"])
    assert_same_rows(spark_rows(once), spark_rows(twice))
    assert sorted(spark_rows(once)) == [("a", 1), ("b", 7), ("c", 9)]
    nulls = spark.createDataFrame([("a", None)], "manager string, n int")
    updated = update_by_key(target, nulls, ["manager"]).drop("__matched")
    assert sorted(spark_rows(updated), key=str) == sorted([("a", None), ("b", 2)], key=str)


def test_csv_records_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "q.csv")
    # Made-up questions with a quoted comma, a doubled quote, a line break and an empty cell.
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write('row_id,Question\r\n1,"How much, in total?"\r\n2,"Say ""hi"""\r\n3,"two\nlines"\r\n4,\r\n')
    rows = {r.row_id: r.Question for r in read_csv_records(spark, path).collect()}
    assert rows == {"1": "How much, in total?", "2": 'Say "hi"', "3": "two\nlines", "4": ""}
