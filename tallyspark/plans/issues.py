"""Issue bot: natural-language issue commands in English and Russian.

'create issue: TITLE in repo REPO' / 'создай issue: TITLE в репо REPO' create
an issue; 'get issue N from repo REPO' / 'покажи issue #N в репо REPO' fetch
one.  Matching ignores case (Unicode) and must cover the whole message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.session import pin_utc
from tallyspark.sources.chat import bot_messages
from tallyspark.sources.tables import read_table

# Whole-message patterns (to the very end, \z), case-insensitive with Unicode case folding.
CREATE_PATTERNS = [r"(?isu)^create issue:(.*) in repo (\S+)\z",
                   r"(?isu)^создай issue:(.*) в репо (\S+)\z"]
GET_PATTERNS = [r"(?isu)^get issue ([0-9]+) from repo (\S+)\z",
                r"(?isu)^покажи issue #([0-9]+) в репо (\S+)\z"]


def extract_issue_commands(messages: DataFrame) -> DataFrame:
    """One row per message: action create/get with repo, title and number, or all null."""
    t = F.col("text")

    def first_match(patterns, group):
        return F.coalesce(*[F.when(t.rlike(p), F.regexp_extract(t, p, group)) for p in patterns])

    create_any = F.greatest(*[t.rlike(p).cast("int") for p in CREATE_PATTERNS]) == 1
    get_any = F.greatest(*[t.rlike(p).cast("int") for p in GET_PATTERNS]) == 1
    action = F.when(create_any, F.lit("create")).when(get_any, F.lit("get"))
    repo = F.when(create_any, first_match(CREATE_PATTERNS, 2)) \
            .when(get_any, first_match(GET_PATTERNS, 2))
    title = F.when(create_any, F.regexp_replace(first_match(CREATE_PATTERNS, 1), r"^\s+|\s+$", ""))
    number = F.when(get_any, first_match(GET_PATTERNS, 1).try_cast("bigint"))
    return messages.select("update_id", "telegram_id", action.alias("action"), repo.alias("repo"),
                           title.alias("title"), number.alias("number"))


def run_extract_issue_commands(spark: SparkSession, data_dir: str):
    pin_utc(spark)
    return extract_issue_commands(bot_messages(read_table(spark, data_dir, "chat_updates"), "issues",
                                               with_text=True))


def gate_authorized(requests: DataFrame, grants: DataFrame, user_col: str = "telegram_id") -> DataFrame:
    """Mark each request by whether its user has a stored tracker credential.

    Only the presence of a grant is checked; no secret is stored in tables.
    The grant list is one row per user, joined as a semi-join flag.
    """
    g = grants.select(F.col("user_id").alias("__uid")).distinct().withColumn("__granted", F.lit(True))
    joined = requests.join(g, requests[user_col] == g["__uid"], "left")
    return joined.withColumn("authorized", F.coalesce("__granted", F.lit(False))) \
                 .drop("__uid", "__granted")


def authorized_issue_requests(updates: DataFrame, grants: DataFrame) -> DataFrame:
    """Parsed issue commands split by credential: (update_id, telegram_id, action, authorized)."""
    commands = extract_issue_commands(bot_messages(updates, "issues", with_text=True))
    return gate_authorized(commands.where(F.col("action").isNotNull()), grants) \
        .select("update_id", "telegram_id", "action", "repo", "number", "title", "authorized")


def run_authorized_issue_requests(spark: SparkSession, data_dir: str):
    """Issue commands with whether the chat has connected its tracker."""
    pin_utc(spark)
    return authorized_issue_requests(read_table(spark, data_dir, "chat_updates"),
                                     read_table(spark, data_dir, "issue_grants"))
