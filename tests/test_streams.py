"""Streams equal their batch jobs, across several micro-batches and a restart."""

import os
import tempfile
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

import builders
from compare import assert_same_rows, spark_rows
from tallyspark.sources.chat import bot_messages
from tallyspark.sources.tables import  read_table
from tallyspark.streaming import ledgers


@pytest.fixture(scope="module")
def landed(sf001):
    """chat_updates of sf0.01 cut into 4 files in received_at order, in a fresh folder."""
    folder = tempfile.mkdtemp(prefix="landed-")
    table = pq.read_table(os.path.join(sf001, "chat_updates.parquet")).sort_by("received_at")
    step = (table.num_rows + 3) // 4
    for i in range(4):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i}.parquet"))
    return folder


def _drain_with_restart(spark, starter, folder, work):
    # First run stops after two files; the second run resumes from the checkpoint.
    q = starter(spark, folder, work, available_now=True, max_files_per_trigger=1)
    q.processAllAvailable()
    q.stop()
    q = starter(spark, folder, work, available_now=True, max_files_per_trigger=1)
    q.awaitTermination(600)


def _land(src, name, sort_col, parts=3):
    folder = tempfile.mkdtemp(prefix="landed-")
    table = pq.read_table(os.path.join(src, f"{name}.parquet")).sort_by(sort_col)
    step = (table.num_rows + parts - 1) // parts
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i}.parquet"))
    return folder


def test_periodic_spend_equals_batch(spark, sf001):
    from tallyspark.streaming import ledgers
    from compare import duck_rows, duckdb_over
    folder = _land(sf001, "expense_entries", "ts")
    work = tempfile.mkdtemp(prefix="work-")
    _drain_with_restart(spark, ledgers.start_periodic_spend_stream, folder, work)
    emitted = spark.read.parquet(f"{work}/windows")
    got = ledgers._windows_out(emitted).unionByName(
        ledgers._windows_out(ledgers.open_windows(spark, f"{work}/checkpoint")))
    sql = """WITH e AS (SELECT DISTINCT ON (entry_id) * FROM expense_entries)
             SELECT user_id, CAST(timezone('Europe/Moscow', ts) AS DATE) AS local_date,
                    CAST(sum(amount) AS DECIMAL(28,2)) AS spent, count(*) AS entries
             FROM e WHERE kind = 'expense' AND amount IS NOT NULL GROUP BY ALL"""
    assert_same_rows(spark_rows(got), duck_rows(duckdb_over(sf001), sql, got.columns))


def test_spending_counts_entries_that_land_long_after_their_day(spark, odd_dir):
    """The table lands in four files as it is, with delays of months."""
    from tallyspark.streaming import ledgers
    folder, work = tempfile.mkdtemp(prefix="landed-"), tempfile.mkdtemp(prefix="work-")
    table = pq.read_table(os.path.join(odd_dir, "expense_entries.parquet"))
    step = -(-table.num_rows // 4)
    for i in range(4):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i}.parquet"))
        os.utime(os.path.join(folder, f"part-{i}.parquet"), (1_700_000_000 + i * 60,) * 2)
    assert ledgers.longest_delay(spark.read.parquet(folder)) > 11 * 86400
    _drain_with_restart(spark, ledgers.start_periodic_spend_stream, folder, work)
    got = ledgers._windows_out(spark.read.parquet(f"{work}/windows")).unionByName(
        ledgers._windows_out(ledgers.open_windows(spark, f"{work}/checkpoint")))
    entries = read_table(spark, odd_dir, "expense_entries").dropDuplicates(["entry_id"]).where("kind = 'expense' AND amount IS NOT NULL")
    assert got.agg({"entries": "sum"}).first()[0] == entries.count()
    assert got.select("user_id", "local_date").distinct().count() == got.count()


def test_review_stream_handles_new_files_once(spark):
    from tallyspark.streaming.documents import start_review_stream, stored_reviews
    folder = tempfile.mkdtemp(prefix="drop-")
    work = tempfile.mkdtemp(prefix="work-")
    # Made-up documents dropped into the folder in two rounds.
    for name, text in [("a.txt", "First document. It has two sentences."), ("b.txt", "Second one.")]:
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write(text)
    start_review_stream(spark, folder, work, available_now=True).awaitTermination(600)
    with open(os.path.join(folder, "c.txt"), "w", encoding="utf-8") as f:
        f.write("Third document arrives later.\n\nWith a second paragraph.")
    start_review_stream(spark, folder, work, available_now=True).awaitTermination(600)
    names = sorted(r.name for r in stored_reviews(spark, work).collect())
    assert names == ["a.txt review", "b.txt review", "c.txt review"]


@pytest.fixture(scope="module")
def landed_late(sf001):
    """The same updates in reverse order of arrival, with one file delivered twice."""
    folder = tempfile.mkdtemp(prefix="landed-late-")
    table = pq.read_table(os.path.join(sf001, "chat_updates.parquet")).sort_by([("received_at", "descending")])
    step = (table.num_rows + 2) // 3
    for i, part in enumerate((0, 1, 0, 2)):
        pq.write_table(table.slice(part * step, step), os.path.join(folder, f"part-{i}.parquet"))
        os.utime(os.path.join(folder, f"part-{i}.parquet"), (1_700_000_000 + i, 1_700_000_000 + i))
    return folder
