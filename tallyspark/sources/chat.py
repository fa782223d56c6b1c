"""Bot updates: de-duplication, flattening and the per-bot request logs.

Updates are landed as nested rows; a redelivered update is an identical row
with the same ``update_id``.  Filters on ``bot`` and payload presence are
applied before de-duplication so they reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.commands import parse_command


def once_per_update(updates: DataFrame) -> DataFrame:
    """Each update_id once.

    A redelivered update is an identical row, so after projecting the needed
    columns the copies are equal rows and ``distinct()`` removes them; it runs
    as a partial hash aggregate on the projected columns (``dropDuplicates``
    on the key would need a sort-based ``first()`` over every text column).
    """
    return updates.distinct()


def message_columns() -> list:
    return [
        F.col("update_id"),
        F.col("bot"),
        F.col("message.chat.id").alias("telegram_id"),
        F.col("message.from.username").alias("username"),
        F.col("message.text").alias("message"),
        F.timestamp_seconds(F.col("message.date")).alias("ts"),
    ]


def flatten_messages(updates: DataFrame) -> DataFrame:
    """Flat message log: one row per message update; callbacks give no row.

    Text is kept exactly (blank and long texts included); ``ts`` is the
    message's epoch-second date as a timestamp.
    """
    return once_per_update(updates.where(F.col("message").isNotNull()).select(*message_columns()))


def bot_messages(updates: DataFrame, bot: str, with_text: bool = False) -> DataFrame:
    """Messages of one bot: update_id, telegram_id, username, text, ts, received_at."""
    cond = (F.col("bot") == F.lit(bot)) & F.col("message").isNotNull()
    if with_text:
        cond = cond & F.col("message.text").isNotNull()
    return once_per_update(updates.where(cond).select(
        "update_id",
        F.col("message.chat.id").alias("telegram_id"),
        F.col("message.from.username").alias("username"),
        F.col("message.text").alias("text"),
        F.timestamp_seconds(F.col("message.date")).alias("ts"),
        "received_at",
    ))


def licence_requests(updates: DataFrame) -> DataFrame:
    """Licence-bot text messages with their parsed command, route and argument."""
    msgs = bot_messages(updates, "licence", with_text=True)
    return parse_command(msgs, "text")
