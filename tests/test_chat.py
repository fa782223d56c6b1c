"""Chat-bot jobs against reference SQL, plus hand-built ordering and parsing cases."""

import pytest

from builders import message, texts
from tallyspark.plans import budget
from tallyspark.sources.chat import bot_messages


def test_context_crosses_partitions(spark):
    # One busy chat cut into many range partitions keeps its exact context.
    items = [(i, 7, 1000 + i // 3, f"m{i}") for i in range(200)] + [(1000, 8, 5, "other")]
    msgs = bot_messages(texts(spark, "shop", items), "shop")
    from tallyspark.operators.sequence import previous_values
    got = {r.update_id: r.context for r in previous_values(
        msgs.where("text is not null"), ["telegram_id"], ["ts", "update_id"], "text", 10,
        out="context", num_partitions=16).collect()}
    for i in range(200):
        assert got[i] == [f"m{j}" for j in range(max(0, i - 10), i)]
    assert got[1000] == []


def test_expense_parsing(spark):
    items = [(1, 3, 1, "кофе 250 рублей"), (2, 3, 2, "x 1 250,50"), (3, 3, 3, "/setlimit"),
             (4, 3, 4, " 5 000 "), (5, 3, 5, "такси 300"), (6, 3, 6, "/report 5")]
    msgs = budget.budget_messages(texts(spark, "budget", items))
    got = {r.update_id: (r.item, str(r.amount)) for r in budget.extract_expenses(msgs).collect()}
    assert got == {1: ("кофе", "250.00"), 2: ("x", "1250.50"), 5: ("такси", "300.00")}
    modes = {r.update_id: (r.mode_before, r.limit_value and str(r.limit_value))
             for r in budget.dialogue_mode_at_message(msgs).collect()}
    assert modes[4] == ("setlimit", "5000.00") and modes[5] == ("base", None)
