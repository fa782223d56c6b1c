"""Licence notices in texts, found through their rarest words.

Each notice has a key phrase.  Its two rarest words, by the number of documents
that hold them, are looked up in a file's word positions; where both stand in
the phrase's relative places, the whole phrase is verified.  Around a verified
phrase, the rest of the notice says how complete it is.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.common import id_and_text, read_table


@dataclass(frozen=True)
class Notice:
    """A licence notice: its label, the mandatory phrase, and the usual words before and after it."""

    label: str
    phrase: str
    before: str = ""
    after: str = ""
    base: bool = False

    @property
    def words(self) -> list[str]:
        return self.phrase.split()


#: Phrases whose every place counts, then further notices.
NOTICES = (
    Notice("mit", "under the mit license", "released", base=True),
    Notice("apache-2", "apache license version 2", "licensed under the", "0", base=True),
    Notice("cc-by-nc", "cc by nc", "licensed under", base=True),
    Notice("gpl", "gnu general public license", "licensed under the", "version"),
    Notice("lgpl", "gnu lesser general public license", "under the terms of the", "version"),
    Notice("agpl", "gnu affero general public license", "under the terms of the", "version"),
    Notice("mpl-2", "mozilla public license", "subject to the terms of the", "v 2 0"),
    Notice("epl", "eclipse public license", "under the terms of the"),
    Notice("bsd", "redistribution and use in source and binary forms", after="with or without modification are permitted"),
    Notice("mit", "permission is hereby granted free of charge to any person", after="obtaining a copy of this software"),
    Notice("isc", "permission to use copy modify and or distribute this software", after="for any purpose with or without fee"),
    Notice("cc-by-sa", "cc by sa", "licensed under"),
    Notice("cc0", "cc0 1 0 universal"),
)

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_words(text: Column) -> Column:
    """Words of ``text``, A-Z as a-z: letters, digits and all characters beyond ASCII."""
    return F.filter(F.split(F.translate(text, _UPPER, _LOWER), _SEPARATORS), lambda w: w != "")


def document_counts(words: DataFrame, vocabulary: list[str]) -> dict[str, int]:
    """In how many rows of ``words`` each word of the (small) vocabulary occurs."""
    found = words.select(F.explode(F.array_intersect("words", F.lit(vocabulary))).alias("word")).groupBy("word").count()
    return {r["word"]: r["count"] for r in found.collect()}


def _places(notice: Notice, rarity: dict[str, int]) -> Column:
    """Verified places of one notice: start, label, base and completeness."""
    words = notice.words
    first, second = (sorted(range(len(words)), key=lambda i: (rarity.get(words[i], 0), i)) * 2)[:2]
    start = lambda hit: hit["at"] - first
    before, after = notice.before.split(), notice.after.split()
    around = [(i - len(before), w) for i, w in enumerate(before)] + [(len(words) + i, w) for i, w in enumerate(after)]

    def stands(hit: Column) -> Column:
        beside = F.get("words", start(hit) + second) == words[second]
        return (hit["word"] == words[first]) & (start(hit) >= 0) & beside & (F.slice("words", F.greatest(start(hit), F.lit(0)) + 1, len(words)) == F.lit(words))

    def described(hit: Column) -> Column:
        found = sum(((F.when(F.get("words", start(hit) + i) == w, 1).otherwise(0)) for i, w in around), F.lit(len(words)))
        return F.struct(start(hit).cast("long").alias("start"), F.lit(notice.label).alias("label"), F.lit(notice.base).alias("base"),
                        (found / (len(words) + len(around))).cast("double").alias("score"))

    return F.transform(F.filter("hits", stands), described)


def find_notices(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """(doc_id, n_words, places) for each row of ``docs`` (doc_id, text).

    ``places`` holds every place of every notice's phrase, with its start in
    words, label, base mark and score (share of the notice that is there).  A
    null or empty text has no words and no places.
    """
    words = id_and_text(docs).select("doc_id", text_words(F.col("text")).alias("words"))
    rarity = document_counts(words, sorted({w for n in notices for w in n.words}))
    rarest = sorted({min(n.words, key=lambda w: (rarity.get(w, 0), n.words.index(w))) for n in notices})
    at_rarest = F.filter(F.transform("words", lambda w, i: F.when(w.isin(rarest), F.struct(i.alias("at"), w.alias("word")))),
                         lambda hit: hit.isNotNull())
    hits = words.withColumn("hits", F.when(F.arrays_overlap("words", F.lit(rarest)), at_rarest))
    return hits.select("doc_id", F.size("words").cast("long").alias("n_words"),
                        F.when(F.col("hits").isNotNull(), F.concat(*[_places(n, rarity) for n in notices])).alias("places"))


def run_licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence labels of all documents."""
    found = find_notices(read_table(spark, data_dir, "documents"))
    places = F.coalesce("places", F.expr("CAST(array() AS array<struct<start: bigint, label: string, base: boolean, score: double>>)"))
    found = found.select("doc_id", "n_words", places.alias("places"), F.filter(places, lambda p: p["base"]).alias("base"))
    labels = lambda name: F.array_join(F.array_sort(F.array_distinct(F.col(name)["label"])), ",")
    return found.select("doc_id", "n_words", F.size("base").cast("long").alias("n_base"), F.array_min(F.col("base")["start"]).alias("first_word"),
                        F.array_max(F.col("base")["start"]).alias("last_word"), labels("base").alias("base_labels"),
                        labels("places").alias("labels"), F.coalesce(F.array_max(F.col("places")["score"]), F.lit(0.0)).alias("score"))
