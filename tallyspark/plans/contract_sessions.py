"""What the contract bot stores: its users, their sessions, the submitted texts in chunks, and a log of actions.

A session is one submitted document.  It counts as analysed if its user starts
an analysis before submitting the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators.keyed import append_new, materialize, upsert_by_key
from tallyspark.operators.sequence import running
from tallyspark.plans.contracts import ANALYZE, CHUNK_OVERLAP, CHUNK_SIZE, fixed_chunks
from tallyspark.session import new_work_dir, pin_utc
from tallyspark.sources.tables import read_table
from tallyspark.streaming.common import change_parts, hash_part, next_version, read_parts


def contract_events(updates: DataFrame) -> DataFrame:
    """The contract bot's updates: user, action, time, and the source and text of a submitted document."""
    text, is_file = F.col("message.text"), F.col("message.document").isNotNull()
    source = F.when(is_file, "file").when(~text.startswith("/"), "text")
    action = F.coalesce("callback_query.data", source, F.when(text.isNotNull(), "command"))
    return (updates.where("bot = 'contracts'")
            .select("update_id", F.coalesce("callback_query.from.id", "message.chat.id").alias("user_id"), action.alias("action"),
                    "received_at", source.alias("source"), F.when(source == "text", text).alias("text"))
            .where("user_id IS NOT NULL").distinct())


def contract_sessions(events: DataFrame) -> DataFrame:
    """One row per submitted document, with its number of text chunks and whether it was analysed.

    Counting a user's submissions in order numbers the events by session, so one
    aggregate sees whether an analysis follows before the next submission.
    """
    length = F.length("text")
    chunks = F.when(length == 0, 0).when(length > 0, 1 + F.floor(F.greatest(length - CHUNK_OVERLAP - 1, F.lit(0)) / (CHUNK_SIZE - CHUNK_OVERLAP)))
    slim = events.select("update_id", "user_id", "received_at", "source", chunks.cast("int").alias("chunks"), (F.col("action") == ANALYZE).alias("analyses"),
                         F.col("source").isNotNull().cast("int").alias("submits"))
    numbered = running(slim, ["user_id"], ["received_at", "update_id"], {"number": (F.sum, "submits")}).where("number > 0")
    first = F.max(F.when(F.col("submits") == 1, F.struct("update_id", "source", "received_at", "chunks"))).alias("first")
    return numbered.groupBy("user_id", "number").agg(first, F.coalesce(F.bool_or("analyses"), F.lit(False)).alias("analysed")).select(
        F.col("first.update_id").alias("session_id"), "user_id", F.col("first.source").alias("source"),
        F.col("first.received_at").alias("started_at"), F.col("first.chunks").alias("chunks"), "analysed")


def store_contract_sessions(updates: DataFrame, root: str) -> DataFrame:
    """Bring the tables under ``root`` up to date with ``updates``; returns all sessions.

    ``users``, ``chunks`` and ``actions`` only grow, by rows whose key they lack.
    ``sessions`` are replaced by key, as an analysis may follow in a later run.
    """
    events = materialize(contract_events(updates))
    append_new(events.groupBy("user_id").agg(F.min("received_at").alias("first_seen")), f"{root}/users", ["user_id"])
    append_new(events.select("update_id", "user_id", "action", F.col("received_at").alias("at")), f"{root}/actions", ["update_id"])
    texts = events.where("source = 'text'").select(F.col("update_id").alias("session_id"), "text")
    append_new(fixed_chunks(texts).select("session_id", "chunk_no", "start", "chunk"), f"{root}/chunks", ["session_id", "chunk_no"])
    sessions = materialize(contract_sessions(events))
    spark, folder = updates.sparkSession, f"{root}/sessions"
    change_parts(sessions, hash_part("session_id"), folder, next_version(spark, folder), lambda old, new: upsert_by_key(old, new, ["session_id"]))
    return read_parts(spark, folder, sessions.schema)


def run_contract_sessions(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The sessions of all landed updates; the bot's tables are kept under ``root``."""
    pin_utc(spark)
    return store_contract_sessions(read_table(spark, data_dir, "chat_updates"), root or new_work_dir(spark, "contract_sessions"))
