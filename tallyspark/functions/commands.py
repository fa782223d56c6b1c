"""Slash-command parsing for the licence bot's message log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The licence bot's commands and the route each one takes.
LICENCE_ROUTES = {
    "createvm": "create",
    "myresources": "view",
    "vmdetails": "view",
    "softwarecatalog": "view",
    "delete": "delete",
    "optimize": "analyse",
    "checkidle": "analyse",
    "help": "help",
}
USER_INPUT_ROUTE = "user_input"


def parse_command(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``command``, ``route`` and ``argument`` columns.

    The first word of the trimmed text, less any '@bot' suffix, is the command
    when it equals one of the known commands exactly (case-sensitive).  The
    argument is the trimmed rest of the text, null when empty, and only kept
    for recognised commands.  Each piece is computed once as its own column,
    so the regular expressions run once per row.
    """
    text = F.col(text_col)
    routes = F.create_map(*[x for k, v in LICENCE_ROUTES.items()
                            for x in (F.lit("/" + k), F.lit(v))])
    staged = (df.withColumn("__first", F.regexp_extract(text, r"^\s*(\S+)", 1))
                .withColumn("__name", F.regexp_replace(F.col("__first"), "@.*$", ""))
                .withColumn("__route", F.try_element_at(routes, F.col("__name"))))
    known = F.col("__route").isNotNull()
    rest = F.regexp_extract(text, r"(?s)^\s*\S+\s+(.*?)\s*$", 1)
    return (staged
            .withColumn("command", F.when(known, F.substring(F.col("__name"), 2, 1 << 20)))
            .withColumn("argument", F.when(known, F.nullif(rest, F.lit(""))))
            .withColumn("route", F.coalesce(F.col("__route"), F.lit(USER_INPUT_ROUTE)))
            .drop("__first", "__name", "__route"))
