"""Jobs that keep stored tables: what they write, and that a second run adds nothing."""

import json
import os
import tempfile

import pandas as pd
import pytest
from builders import callback, message, updates

from compare import assert_matches_sql, duck_rows, duckdb_over, spark_rows
from tallyspark.plans.assistants import message_history, run_message_history
from tallyspark.plans.budget import run_budget_ledger_update
from tallyspark.plans.chat_sql import BUDGET_LEDGER_SQL
from tallyspark.plans.contract_sessions import run_contract_sessions, store_contract_sessions
from tallyspark.plans.licence_upkeep import clean_licence_tables, run_licence_cleanup, run_rejected_command_log
from tallyspark.plans.licences import run_create_vm_requests, run_delete_vm_requests

HISTORY_SQL = """
SELECT DISTINCT update_id, CAST(message.chat.id AS VARCHAR) AS session_id, CAST(message."from".id AS VARCHAR) AS user_id,
       message."from".username AS username, message."from".first_name AS first_name, 'user' AS role, message.text AS content,
       to_timestamp(message.date) AS created_at
FROM chat_updates WHERE bot = 'shop' AND message.text IS NOT NULL"""

SESSIONS_SQL = """
WITH e AS (
  SELECT DISTINCT update_id, received_at, coalesce(callback_query."from".id, message.chat.id) AS user_id, message.text AS text,
         callback_query.data = 'btn_analyze_start' AS analyses,
         CASE WHEN message.document IS NOT NULL THEN 'file' WHEN NOT starts_with(message.text, '/') THEN 'text' END AS source
  FROM chat_updates WHERE bot = 'contracts'),
n AS (SELECT *, lead(CASE WHEN source IS NOT NULL THEN (received_at, update_id) END IGNORE NULLS)
                OVER (PARTITION BY user_id ORDER BY received_at, update_id) AS next FROM e WHERE user_id IS NOT NULL)
SELECT update_id AS session_id, user_id, source, received_at AS started_at,
       CASE WHEN source = 'text' THEN CAST(CASE WHEN text = '' THEN 0 ELSE greatest(length(text) - 301, 0) // 1700 + 1 END AS INTEGER) END AS chunks,
       EXISTS (FROM n a WHERE a.user_id = n.user_id AND a.analyses AND (a.received_at, a.update_id) > (n.received_at, n.update_id)
                 AND (n.next IS NULL OR (a.received_at, a.update_id) < n.next)) AS analysed
FROM n WHERE source IS NOT NULL"""

CLEANUP_SQL = r"""
WITH v AS (
  SELECT 'users' AS table_name, user_id AS k, license_type AS old_value, lower(trim(license_type, E' \t\r\n')) AS new_value FROM license_users
  UNION ALL SELECT 'software_catalog', software_id, category, trim(category, E' \t\r\n') FROM software_catalog
  UNION ALL SELECT 'virtual_machines', vm_id, status, lower(trim(status, E' \t\r\n')) FROM virtual_machines)
SELECT table_name, CAST(k AS VARCHAR) AS row_key, old_value, new_value FROM v WHERE old_value IS DISTINCT FROM new_value"""


@pytest.fixture
def folder():
    return os.path.join(tempfile.mkdtemp(prefix="stored-"), "table")


def test_message_history_grows_by_new_messages_only(spark, odd_dir, folder):
    history = run_message_history(spark, odd_dir, folder)
    said = history.where("role = 'user'")
    assert_matches_sql(said, odd_dir, HISTORY_SQL)
    assert history.where("role = 'assistant' AND content IS NOT NULL").count() == said.count()
    assert run_message_history(spark, odd_dir, folder).count() == history.count()


def test_the_model_is_asked_once_about_each_message(spark, folder):
    first = updates(spark, [(1, "shop", 1, message(5, "roses?", 1), None), (2, "shop", 2, message(5, " ", 2), None)])
    message_history(first, folder, lambda prompts: pd.Series(["one"] * len(prompts)))

    def only_the_new_one(prompts):
        assert len(prompts) == 1 and prompts[0].startswith("tulips?") and "roses?" in prompts[0]
        return pd.Series([None])

    more = first.union(first).union(updates(spark, [(3, "shop", 3, message(5, "tulips?", 3), None)]))
    rows = message_history(more, folder, only_the_new_one).orderBy("update_id", "role").collect()
    assert [(r.update_id, r.role, r.content) for r in rows] == [
        (1, "assistant", "one"), (1, "user", "roses?"), (2, "assistant", "one"), (2, "user", " "), (3, "assistant", None), (3, "user", "tulips?")]


def test_an_analysis_in_a_later_run_marks_its_session(spark, folder):
    first = [(1, "contracts", 1, message(5, "a contract", 1), None), (2, "contracts", 2, message(5, "/start", 2), None)]
    assert [r.analysed for r in store_contract_sessions(updates(spark, first), folder).collect()] == [False]
    more = first + [(3, "contracts", 3, None, callback(5, "btn_analyze_start")), (4, "contracts", 4, message(5, "", 4), None)]
    rows = store_contract_sessions(updates(spark, more), folder).orderBy("session_id").collect()
    assert [(r.session_id, r.chunks, r.analysed) for r in rows] == [(1, 1, True), (4, 0, False)]


@pytest.mark.parametrize("which", ["sf0001", "odd_dir"])
def test_rejected_commands_are_logged_once(spark, request, which, folder):
    data_dir = request.getfixturevalue(which)
    log = run_rejected_command_log(spark, data_dir, folder).collect()
    refused = {r.update_id: r.message for r in run_delete_vm_requests(spark, data_dir).where("NOT success").collect()}
    refused |= {r.update_id: r.reason for r in run_create_vm_requests(spark, data_dir).where("NOT admitted").collect()}
    assert {r.update_id: r.error_message for r in log} == refused and len(log) == len(refused) > 0
    texts = dict(duck_rows(duckdb_over(data_dir), "SELECT DISTINCT update_id, message.text AS text FROM chat_updates WHERE bot = 'licence'", ["update_id", "text"]))
    assert all(json.loads(r.context_data) == {"user_input": texts[r.update_id]} for r in log)
    highest = spark.read.parquet(f"{data_dir}/workflow_errors.parquet").agg({"error_id": "max"}).first()[0]
    assert len({r.error_id for r in log}) == len(log) and min(r.error_id for r in log) > highest
    assert sorted(run_rejected_command_log(spark, data_dir, folder).collect()) == sorted(log)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_budget_messages_are_recorded_once(spark, request, which, folder):
    data_dir = request.getfixturevalue(which)
    ledger = run_budget_ledger_update(spark, data_dir, folder)
    assert_matches_sql(ledger.drop("entry_id"), data_dir, BUDGET_LEDGER_SQL)
    highest = spark.read.parquet(f"{data_dir}/expense_entries.parquet").agg({"entry_id": "max"}).first()[0]
    rows = ledger.collect()
    assert len({r.entry_id for r in rows}) == len(rows) > 0 and min(r.entry_id for r in rows) > highest
    assert {r.kind for r in rows} == {"expense", "limit"}
    assert sorted(run_budget_ledger_update(spark, data_dir, folder).select("update_id", "entry_id").collect()) == sorted((r.update_id, r.entry_id) for r in rows)


@pytest.mark.parametrize("which", ["sf0001", "odd_dir"])
def test_licence_cleanup(spark, request, which, folder):
    data_dir = request.getfixturevalue(which)
    report = run_licence_cleanup(spark, data_dir, target=folder)
    assert_matches_sql(report, data_dir, CLEANUP_SQL)
    after = [spark.read.parquet(f"{folder}/{name}") for name in ("users", "software_catalog", "virtual_machines")]
    assert clean_licence_tables(*after, "2024-05-01 00:00:00", f"{folder}-again").count() == 0
    before = spark.read.parquet(f"{data_dir}/virtual_machines.parquet")
    touched = report.where("table_name = 'virtual_machines'").count()
    assert before.exceptAll(after[2]).count() == touched == after[2].where("updated_at = '2024-04-01'").exceptAll(before).count()
    assert spark_rows(before.drop("status", "updated_at").exceptAll(after[2].drop("status", "updated_at"))) == []
