"""Budget bot: dialogue mode, expense parsing, monthly status and the daily report.

Users type expenses as free text ('кофе 250 рублей', 'x 1 250,50') and set a
monthly limit with '/setlimit' followed by a message holding the number.  The
ledger (``expense_entries``) holds parsed expenses and limits per chat.
Local days and months are Moscow calendar days and months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.time import MOSCOW, day_bounds, instant, local_date, month_start
from tallyspark.operators.keyed import assign_ids, materialize, read_stored, without_stored
from tallyspark.operators.sequence import previous_values, running
from tallyspark.session import new_work_dir, pin_utc
from tallyspark.sources.chat import bot_messages
from tallyspark.sources.tables import read_table

DEFAULT_AS_OF = "2024-03-20 00:00:00"
SETLIMIT = "/setlimit"
LEDGER = ("update_id long, entry_id long, user_id long, ts timestamp, kind string, category string, "
          "amount decimal(18,2), note string")

# A number: digits, optionally continued by groups of three after single
# spaces, optionally followed by ',' or '.' and one or two decimals.
NUMBER = r"[0-9]+(?: [0-9]{3})*(?:[.,][0-9]{1,2})?"


def strip_ws(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def number_value(c: Column) -> Column:
    """Decimal value of a matched number: spaces dropped, comma read as the point."""
    return F.translate(F.regexp_replace(c, " ", ""), ",", ".").try_cast("decimal(18,2)")


def with_mode(messages: DataFrame) -> DataFrame:
    """Add ``mode_before``: 'setlimit' right after a '/setlimit' message, else 'base'.

    The previous message of the chat comes from the skew-safe ordered scan.
    """
    flagged = messages.withColumn("__setlimit", strip_ws(F.col("text")) == F.lit(SETLIMIT))
    prev = previous_values(flagged, ["telegram_id"], ["ts", "update_id"], "__setlimit", 1,
                           out="__prev")
    mode = F.when(F.coalesce(F.col("__prev")[0], F.lit(False)), F.lit("setlimit")).otherwise(F.lit("base"))
    return prev.withColumn("mode_before", F.when(F.size("__prev") > 0, mode).otherwise(F.lit("base"))) \
               .drop("__prev", "__setlimit")


def dialogue_mode_at_message(messages: DataFrame) -> DataFrame:
    """Mode in force at each message and the limit a message sets in 'setlimit' mode."""
    return with_mode(messages).select("update_id", "telegram_id", "mode_before", limit_value().alias("limit_value"))


def limit_value() -> Column:
    """The limit that a message with its ``mode_before`` sets, else null."""
    t = strip_ws(F.col("text"))
    return F.when((F.col("mode_before") == "setlimit") & t.rlike(f"^{NUMBER}$"), number_value(t)).cast("decimal(18,2)")


def extract_expenses(messages: DataFrame) -> DataFrame:
    """(item, amount) rows from free-text expense messages in 'base' mode.

    The amount is the leftmost number; the item is the text before it, trimmed
    and lower-cased, or null when empty.  Commands ('/...') are skipped.
    """
    is_expense, item, amount = expense_parts()
    return with_mode(messages).where(is_expense).select("update_id", "telegram_id", "ts", item.alias("item"), amount.alias("amount"))


def expense_parts() -> tuple[Column, Column, Column]:
    """Whether a message with its ``mode_before`` is an expense, and its item and amount."""
    before = f"(?s)^(.*?)(?:{NUMBER})"
    number = F.regexp_extract(F.col("text"), NUMBER, 0)
    item = F.nullif(F.lower(strip_ws(F.regexp_extract("text", before, 1))), F.lit(""))
    keep = (F.col("mode_before") == "base") & ~F.col("text").startswith("/") & F.col("text").rlike(NUMBER)
    return keep, item, number_value(number)


def clean_category(c: Column | str = "category") -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(col))


def expenses(entries: DataFrame) -> DataFrame:
    """Expense rows, each entry_id once.

    Copies of an entry are identical rows, so filtering first and ``distinct()``
    (a hash aggregate) remove them exactly.
    """
    cols = ["entry_id", "user_id", "ts", "kind", "category", "amount"]
    return entries.where(F.col("kind") == "expense").select(*cols).distinct()


def monthly_budget_status(entries: DataFrame, as_of: str = DEFAULT_AS_OF, tz: str = MOSCOW) -> DataFrame:
    """Current local month's spend per (user, category) against the user's latest limit."""
    at = instant(as_of)
    start = month_start(at, tz)
    spent = (expenses(entries)
             .where((F.col("ts") >= start) & (F.col("ts") < at) & F.col("amount").isNotNull())
             .groupBy("user_id", clean_category().alias("category"))
             .agg(F.sum("amount").cast("decimal(28,2)").alias("spent")))
    limits = (entries.where((F.col("kind") == "limit") & (F.col("ts") <= at))
                     .groupBy("user_id")
                     .agg(F.max_by(F.col("amount"), F.struct("ts", "entry_id")).alias("monthly_limit")))
    # The user's total is a second partial aggregate joined back on user_id,
    # not a window, so a user with very many categories never fills one task.
    totals = spent.groupBy("user_id").agg(F.sum("spent").cast("decimal(28,2)").alias("user_total"))
    joined = spent.join(totals, "user_id").join(limits, "user_id", "left")
    return joined.select(
        "user_id", "category", "spent", "user_total",
        F.col("monthly_limit").cast("decimal(18,2)").alias("monthly_limit"),
        (F.col("monthly_limit") - F.col("user_total")).cast("decimal(29,2)").alias("remaining"),
        (F.col("user_total") > F.col("monthly_limit")).alias("over_limit"))


def daily_spend(entries: DataFrame, as_of: str = DEFAULT_AS_OF, tz: str = MOSCOW) -> DataFrame:
    """Previous local day's spend per (user, category); null amounts count as entries only."""
    lo, hi = day_bounds(instant(as_of), 1, tz)
    return (expenses(entries)
            .where((F.col("ts") >= lo) & (F.col("ts") < hi))
            .groupBy("user_id", clean_category().alias("category"))
            .agg(F.sum("amount").cast("decimal(28,2)").alias("spent"),
                 F.count(F.lit(1)).cast("bigint").alias("entries")))


def budget_messages(updates: DataFrame) -> DataFrame:
    return bot_messages(updates, "budget", with_text=True)


def run_dialogue_mode_at_message(spark: SparkSession, data_dir: str):
    pin_utc(spark)
    return dialogue_mode_at_message(budget_messages(read_table(spark, data_dir, "chat_updates")))


def run_extract_expenses(spark: SparkSession, data_dir: str):
    pin_utc(spark)
    return extract_expenses(budget_messages(read_table(spark, data_dir, "chat_updates")))


def run_monthly_budget_status(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF):
    pin_utc(spark)
    return monthly_budget_status(read_table(spark, data_dir, "expense_entries"), as_of)


def run_daily_spend_report(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF):
    pin_utc(spark)
    return daily_spend(read_table(spark, data_dir, "expense_entries"), as_of)


def budget_status_replies(messages: DataFrame, entries: DataFrame, tz: str = MOSCOW) -> DataFrame:
    """The month's spending so far and the limit in force at each /status or /report request.

    Requests and ledger rows are put in one order per user, so each answer is a
    running aggregate at the request's place, however busy the user.
    """
    requests = messages.where(strip_ws(F.col("text")).isin("/status", "/report")) \
        .select("update_id", F.col("telegram_id").alias("user_id"), "ts", F.lit(1).alias("turn"))
    limits = entries.where("kind = 'limit' AND user_id IS NOT NULL") \
        .select("entry_id", "user_id", "ts", F.lit(0).alias("turn"), F.struct("ts", "entry_id", "amount").alias("set"))
    limited = running(requests.unionByName(limits, allowMissingColumns=True), ["user_id"],
                      ["ts", "turn", "entry_id", "update_id"], {"latest": (F.max, "set")}) \
        .where("turn = 1").select("update_id", "user_id", "ts", "turn", F.col("latest.amount").alias("monthly_limit"))
    spending = expenses(entries).where("user_id IS NOT NULL") \
        .select("entry_id", "user_id", "ts", F.lit(2).alias("turn"), "amount", F.lit(1).alias("one"))
    both = limited.unionByName(spending, allowMissingColumns=True) \
        .withColumn("month", F.trunc(local_date("ts", tz), "month"))
    answered = running(both, ["user_id", "month"], ["ts", "turn", "entry_id", "update_id"],
                       {"total": (F.sum, "amount"), "entries": (F.sum, "one")}).where("turn = 1")
    spent = F.coalesce("total", F.lit(0)).cast("decimal(28,2)")
    return answered.select("update_id", "user_id", F.col("ts").alias("asked_at"), spent.alias("spent"),
                           F.coalesce("entries", F.lit(0)).cast("bigint").alias("entries"),
                           F.col("monthly_limit").cast("decimal(18,2)").alias("monthly_limit"),
                           (F.col("monthly_limit") - spent).cast("decimal(29,2)").alias("remaining"))


def run_budget_status_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    pin_utc(spark)
    return budget_status_replies(budget_messages(read_table(spark, data_dir, "chat_updates")),
                                 read_table(spark, data_dir, "expense_entries"))


def budget_limit_alerts(entries: DataFrame, tz: str = MOSCOW) -> DataFrame:
    """Per user and local month, the first ledger entry after which spending exceeds the limit in force.

    Both a further expense and a lowered limit can be that entry.  The limit is
    the latest one set, in any month; without one nothing is exceeded.
    """
    ledger = (entries.where(F.col("kind").isin("expense", "limit")).select("entry_id", "user_id", "ts", "kind", "amount").distinct()
              .withColumn("set", F.when(F.col("kind") == "limit", F.struct("ts", "entry_id", "amount"))))
    limited = running(ledger, ["user_id"], ["ts", "entry_id"], {"latest": (F.max, "set")}) \
        .select("entry_id", "user_id", "ts", F.trunc(local_date("ts", tz), "month").alias("month"),
                F.when(F.col("kind") == "expense", F.col("amount")).alias("expense"), F.col("latest.amount").alias("monthly_limit"))
    summed = running(limited, ["user_id", "month"], ["ts", "entry_id"], {"total": (F.sum, "expense")}) \
        .withColumn("spent", F.coalesce("total", F.lit(0)).cast("decimal(28,2)"))
    first = F.min(F.struct("ts", "entry_id", "spent", "monthly_limit")).alias("first")
    return (summed.where(F.col("spent") > F.col("monthly_limit")).groupBy("user_id", "month").agg(first)
            .select("user_id", "month", *[F.col(f"first.{c}").alias(c) for c in ("entry_id", "ts", "spent", "monthly_limit")]))


def run_budget_limit_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    pin_utc(spark)
    return budget_limit_alerts(read_table(spark, data_dir, "expense_entries"))


def ledger_entries(messages: DataFrame) -> DataFrame:
    """The expense or new limit that each budget message records; other messages give no row."""
    is_expense, item, amount = expense_parts()
    limit = limit_value()
    return with_mode(messages).where(is_expense | limit.isNotNull()).select(
        "update_id", F.col("telegram_id").alias("user_id"), "ts", F.when(is_expense, "expense").otherwise("limit").alias("kind"),
        F.when(is_expense, item).alias("category"), F.when(is_expense, amount).otherwise(limit).cast("decimal(18,2)").alias("amount"),
        F.col("text").alias("note"))


def record_messages(messages: DataFrame, entries: DataFrame, path: str) -> DataFrame:
    """Append what ``messages`` record to the ledger kept at ``path`` beside ``entries``; returns what it holds.

    New ids follow the largest of both.  Each entry keeps the message that caused
    it, so a redelivered message or a rerun adds nothing.
    """
    spark = messages.sparkSession
    recorded = read_stored(spark, path, LEDGER)
    new = materialize(without_stored(ledger_entries(messages), path, ["update_id"]))
    numbered = assign_ids(new, entries.select("entry_id").union(recorded.select("entry_id")), "entry_id", ["update_id"])
    numbered.select(*recorded.columns).write.mode("append").parquet(path)
    return read_stored(spark, path, LEDGER)


def run_budget_ledger_update(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Ledger entries of all landed budget messages, as stored at ``path``."""
    pin_utc(spark)
    messages = budget_messages(read_table(spark, data_dir, "chat_updates"))
    return record_messages(messages, read_table(spark, data_dir, "expense_entries"), path or new_work_dir(spark, "budget_ledger"))
