"""Weekly topic digest: last week's most relevant articles per topic and a report.

Topics are a short list chosen by the caller, so they travel with the plan
as literals: each article is scored against every topic in one projection
(no shuffle), and only the per-topic top k, trimmed before the shuffle,
is ranked and joined back to its text.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.operators.inference import extractive_generator, generate
from tallyspark.operators.topk import top_k_per_group
from tallyspark.session import pin_utc
from tallyspark.sources.tables import read_table

DEFAULT_AS_OF = "2024-03-25"
DEFAULT_TOPICS = ["vector index", "contract risk", "delivery price"]
DEFAULT_REQUEST = "Vector index\n\n contract risk \nvector INDEX\ndelivery price"
THRESHOLD = 0.6
K = 5
WORD = r"[\p{L}\p{Nd}]+"
PY_WORD = re.compile(r"[^\W_]+", re.UNICODE)


def topic_words(topic: str) -> list[str]:
    return sorted({w.lower() for w in PY_WORD.findall(topic)})


def search_topics(articles: DataFrame, topics: list[str] | None = None, as_of: str = DEFAULT_AS_OF,
                  threshold: float = THRESHOLD, k: int = K) -> DataFrame:
    """Per topic, the k best recent articles with score > threshold, with full text.

    Score: share of the topic's distinct words present among the article's
    title and text words (runs of letters and digits, lower-cased).
    Articles published after ``as_of - 7 days`` (no upper bound) qualify.
    """
    topics = DEFAULT_TOPICS if topics is None else topics
    spec = F.array(*[F.struct(F.lit(t).alias("topic"),
                              F.array(*[F.lit(w) for w in topic_words(t)]).cast("array<string>")
                              .alias("terms"))
                     for t in topics])
    recent = articles.where(F.col("published_at") > F.date_sub(F.lit(as_of).cast("date"), 7))
    words = F.array_distinct(F.transform(
        F.regexp_extract_all(F.concat_ws(" ", "title", "text"), F.lit(WORD), 0), F.lower))
    scored = (recent.select("article_id", words.alias("__words"), F.inline(spec))
                    .where(F.size("terms") > 0)
                    .select("topic", "article_id",
                            (F.size(F.array_intersect("terms", "__words")) / F.size("terms"))
                            .cast("double").alias("score"))
                    .where(F.col("score") > F.lit(threshold)))
    best = top_k_per_group(scored, ["topic"], [F.col("score").desc(), F.col("article_id").asc()], k)
    # At most k rows per topic: broadcast the winners to the article scan.
    texts = recent.select("article_id", "title", "text")
    return (F.broadcast(best).join(texts, "article_id")
            .select("topic", F.col("rank").cast("int").alias("rank"), "article_id", "score", "title",
                    "text"))


def trend_digest(selected: DataFrame, model=None) -> DataFrame:
    """One Markdown report per topic from its selected articles, written by ``model``.

    Each topic has at most k articles, so gathering them in rank order is a
    bounded collect.  The default model is the offline extractive stand-in.
    """
    gathered = (selected.groupBy("topic")
                        .agg(F.sort_array(F.collect_list(F.struct("rank", "title", "text")))
                             .alias("items")))
    context = F.array_join(F.transform("items", lambda x: F.concat(
        F.lit("## "), x["title"], F.lit("\n"), x["text"])), "\n\n")
    prompt = F.concat(F.lit("Weekly digest: "), F.col("topic"), F.lit("\n---\n"), context)
    drafted = generate(gathered, prompt, model or extractive_generator(""), output="summary")
    report = F.concat(F.lit("# Weekly digest: "), F.col("topic"), F.lit("\n\n"),
                      F.array_join(F.transform("items", lambda x: F.concat(
                          x["rank"].cast("string"), F.lit(". **"), x["title"], F.lit("**"))), "\n"),
                      F.lit("\n\n"), F.coalesce(F.col("summary"), F.lit("")))
    return drafted.select("topic", F.size("items").alias("articles"), report.alias("report"), "error")


def run_search_topics(spark: SparkSession, data_dir: str):
    pin_utc(spark)
    return search_topics(read_table(spark, data_dir, "news_articles"))


def run_trend_digest(spark: SparkSession, data_dir: str):
    pin_utc(spark)
    return trend_digest(search_topics(read_table(spark, data_dir, "news_articles")))


def split_topics(request: str) -> list[str]:
    """Topics of a request message: its trimmed lines that have a word, the first spelling of each."""
    topics = {}
    for line in map(str.strip, request.splitlines()):
        if topic_words(line):
            topics.setdefault(line.lower(), line)
    return list(topics.values())


def topic_trends(articles: DataFrame, request: str = DEFAULT_REQUEST, threshold: float = THRESHOLD) -> DataFrame:
    """Per topic of the request and week: relevant articles, all articles, their share and its change.

    An article is relevant if more than ``threshold`` of the topic's words are
    among its own.  Articles without a date are left out.
    """
    topics = F.array(*[F.struct(F.lit(t).alias("topic"), F.lit(topic_words(t)).alias("terms")) for t in split_topics(request)])
    words = F.array_distinct(F.transform(F.regexp_extract_all(F.concat_ws(" ", "title", "text"), F.lit(WORD), 0), F.lower))
    week = F.to_date(F.date_trunc("week", "published_at"))
    weekly = (articles.where("published_at IS NOT NULL").select(week.alias("week"), words.alias("words"))
              .select("week", "words", F.inline(topics)).groupBy("topic", "week")
              .agg(F.count_if(F.size(F.array_intersect("terms", "words")) / F.size("terms") > threshold).alias("relevant"),
                   F.count(F.lit(1)).alias("articles"))
              .withColumn("share", F.col("relevant") / F.col("articles")))
    before = F.lag("share").over(Window.partitionBy("topic").orderBy("week"))  # a row per week
    return weekly.withColumn("change", F.col("share") - before)


def run_topic_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    pin_utc(spark)
    return topic_trends(read_table(spark, data_dir, "news_articles"))


def rising_terms(articles: DataFrame, k: int = 10, history: int = 4) -> DataFrame:
    """Per week, the ``k`` words whose share of articles rises most against the ``history`` weeks before.

    Weeks without articles in that history are left out.  Within a week all
    rises have the same denominator, so whole numbers rank them exactly.
    """
    words = F.array_distinct(F.transform(F.regexp_extract_all(F.concat_ws(" ", "title", "text"), F.lit(WORD), 0), F.lower))
    dated = articles.where("published_at IS NOT NULL").select(F.to_date(F.date_trunc("week", "published_at")).alias("week"), words.alias("words"))

    def with_history(counts: DataFrame, *key: str) -> DataFrame:
        """Each week's count ``n`` beside the sum of the weeks before it."""
        none = F.lit(0).cast("long")
        here = F.struct("week", F.col("n").alias("now"), none.alias("before"))
        later = [F.struct(F.date_add("week", 7 * i).alias("week"), none.alias("now"), F.col("n").alias("before")) for i in range(1, history + 1)]
        return (counts.select(*key, F.inline(F.array(here, *later))).groupBy("week", *key)
                .agg(F.sum("now").alias("now"), F.sum("before").alias("before")).where("now > 0"))

    weeks = with_history(dated.groupBy("week").agg(F.count("*").alias("n"))).where("before > 0") \
        .select("week", F.col("now").alias("articles"), F.col("before").alias("earlier_articles"))
    terms = with_history(dated.select("week", F.explode("words").alias("word")).groupBy("week", "word").agg(F.count("*").alias("n")), "word")
    wide = lambda a, b: F.col(a).cast("decimal(19,0)") * F.col(b).cast("decimal(19,0)")
    rises = terms.join(weeks, "week").withColumn("gain", wide("now", "earlier_articles") - wide("before", "articles")).where("gain > 0")
    return top_k_per_group(rises, ["week"], [F.col("gain").desc(), F.col("word")], k).select(
        "week", "rank", "word", (F.col("now") / F.col("articles")).alias("share"), (F.col("before") / F.col("earlier_articles")).alias("earlier_share"),
        (F.col("gain").cast("double") / F.col("articles") / F.col("earlier_articles")).alias("rise"))


def run_rising_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    pin_utc(spark)
    return rising_terms(read_table(spark, data_dir, "news_articles"))
