"""Exact duplicates, found by progressive refinement.

Texts are equal when they are identical without white space.  Documents are
first told apart by length, then by a hash of the first characters; only the
groups left after that are compared by a hash of the whole text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.common import id_and_text, read_table, staged, without

_WHITE_SPACE = r"[\x20\x09-\x0D]+"
_PREFIX_CHARS = 200


def without_space(text: Column) -> Column:
    """``text`` without ASCII white space."""
    return F.regexp_replace(text, _WHITE_SPACE, "")


def duplicate_groups(docs: DataFrame, all_digests: bool = False) -> DataFrame:
    """Each row of ``docs`` (doc_id, text) with the row of its group that stays.

    Returns doc_id, keep_id, group_size, kept and text_sha256.  The longest
    original text stays, then the smallest doc_id.  A null text equals an empty
    one.  The digest is null where length or prefix settled the matter, unless
    ``all_digests`` asks for it everywhere.  Document ids are unique.
    """
    body = id_and_text(docs).withColumn("body", without_space(F.col("text")))
    facts = staged(body.select("doc_id", F.length("body").alias("chars"),
                               F.xxhash64(F.substring("body", 1, _PREFIX_CHARS)).alias("prefix")), "exact_dedup")
    shared_length = facts.groupBy("chars").count().where("count > 1").select("chars")
    # Counted before they meet the shared lengths, so that many texts of one length are spread and added up early.
    shared_prefix = staged(facts.groupBy("chars", "prefix").count().where("count > 1").select("chars", "prefix")
                           .join(shared_length, "chars", "left_semi"), "exact_dedup")
    if not all_digests:
        open_ids = facts.join(shared_prefix, ["chars", "prefix"], "left_semi").select("doc_id")
        body = body.join(open_ids, "doc_id", "left_semi")
    full = staged(body.select("doc_id", F.length("text").alias("points"), F.length("body").alias("chars"),
                              F.xxhash64(F.substring("body", 1, _PREFIX_CHARS)).alias("prefix"),
                              F.sha2(F.col("body").cast("binary"), 256).alias("text_sha256")), "exact_dedup")
    # The largest struct has the most code points and, by the inverted id, the smallest doc_id.
    best = F.max(F.struct("points", F.bitwise_not("doc_id").alias("id")))
    groups = staged(full.join(shared_prefix, ["chars", "prefix"], "left_semi").groupBy("text_sha256")
                    .agg(F.count("*").alias("group_size"), F.bitwise_not(best["id"]).alias("keep_id"))
                    .where("group_size > 1"), "exact_dedup")
    rows = full if all_digests else facts.join(full.select("doc_id", "text_sha256"), "doc_id", "left")
    keep = F.coalesce("keep_id", "doc_id")
    return (rows.join(groups, "text_sha256", "left")
            .select("doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    (keep == F.col("doc_id")).alias("kept"), "text_sha256"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, also where rows share an id; all columns remain."""
    return without(docs, lambda rows: duplicate_groups(rows).where("not kept"))


def run_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate groups of all documents, with each text's digest."""
    return duplicate_groups(read_table(spark, data_dir, "documents"), all_digests=True)


#: The same groups, straight from the definition.
EXACT_DUPLICATES_SQL = r"""
WITH t AS (
  SELECT doc_id, length(coalesce(text, '')) AS points,
         sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', '', 'g')) AS text_sha256
  FROM documents)
SELECT doc_id, first_value(doc_id) OVER w AS keep_id, count(*) OVER (PARTITION BY text_sha256) AS group_size,
       doc_id = first_value(doc_id) OVER w AS kept, text_sha256
FROM t WINDOW w AS (PARTITION BY text_sha256 ORDER BY points DESC, doc_id)
"""
