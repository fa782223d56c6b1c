"""String column expressions shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_LABEL = "Unknown"

# A plain decimal number after trimming: optional sign, digits, optional fraction.
PLAIN_DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def label_or_unknown(col: Column | str) -> Column:
    """A null or empty label becomes 'Unknown'; whitespace and case are kept."""
    c = _col(col)
    return F.when(c.isNull() | (c == F.lit("")), F.lit(UNKNOWN_LABEL)).otherwise(c)


def non_empty(col: Column | str) -> Column:
    c = _col(col)
    return c.isNotNull() & (c != F.lit(""))


def plain_amount(col: Column | str, precision: int = 38, scale: int = 2) -> Column:
    """Amount typed as text: a trimmed plain decimal is parsed, anything else is 0."""
    c = F.trim(_col(col))
    dtype = f"decimal({precision},{scale})"
    zero = F.lit(0).cast(dtype)
    return F.when(c.rlike(PLAIN_DECIMAL), F.coalesce(c.try_cast(dtype), zero)).otherwise(zero)


def escape_html(col: Column | str) -> Column:
    """Escape &, <, >, double and single quotes for an HTML body."""
    c = _col(col)
    for raw, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#39;")):
        c = F.replace(c, F.lit(raw), F.lit(entity))
    return c


def like_fragment_pattern(term: Column | str) -> Column:
    """'%' + term + '%' for ILIKE where only '%' and '_' of the term are wildcards.

    Backslash is the LIKE escape character, so a literal backslash in the term
    is doubled; every other character stays literal.
    """
    t = F.replace(_col(term), F.lit("\\"), F.lit("\\\\"))
    return F.concat(F.lit("%"), t, F.lit("%"))


def render_template(template: str, *columns: Column | str) -> Column:
    """Fill a ``%s`` template with column values (prompts, file names, keys)."""
    return F.format_string(template, *[_col(c) for c in columns])
