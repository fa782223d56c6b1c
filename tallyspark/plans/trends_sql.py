"""Reference SQL (DuckDB dialect) for the topic search, used by the tests."""

SEARCH_TOPICS_SQL = r"""
WITH t(topic) AS (VALUES ('vector index'), ('contract risk'), ('delivery price')),
tw AS (SELECT topic, list_distinct(regexp_extract_all(lower(topic), '[\p{L}\p{Nd}]+')) AS terms FROM t),
a AS (
  SELECT article_id, title, text,
         list_distinct(regexp_extract_all(lower(concat_ws(' ', title, text)), '[\p{L}\p{Nd}]+')) AS words
  FROM news_articles WHERE published_at > DATE '2024-03-25' - INTERVAL 7 DAYS),
s AS (
  SELECT tw.topic, a.article_id, a.title, a.text,
         CAST(len(list_intersect(tw.terms, a.words)) AS DOUBLE) / len(tw.terms) AS score
  FROM tw, a),
r AS (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY score DESC, article_id) AS rank
      FROM s WHERE score > 0.6)
SELECT topic, CAST(rank AS INTEGER) AS rank, article_id, score, title, text FROM r WHERE rank <= 5
"""

TOPIC_TRENDS_SQL = """
WITH topics(topic, terms) AS (VALUES ('Vector index', ['vector', 'index']), ('contract risk', ['contract', 'risk']),
                                     ('delivery price', ['delivery', 'price'])),
words AS (SELECT date_trunc('week', published_at)::DATE AS week,
                 list_distinct(regexp_extract_all(lower(concat_ws(' ', title, text)), '[\\p{L}\\p{Nd}]+')) AS own
          FROM news_articles WHERE published_at IS NOT NULL),
weekly AS (SELECT topic, week, count(*) FILTER (len(list_intersect(terms, own)) / len(terms) > 0.6) AS relevant,
                  count(*) AS articles FROM words CROSS JOIN topics GROUP BY ALL)
SELECT *, relevant / articles AS share,
       relevant / articles - lag(relevant / articles) OVER (PARTITION BY topic ORDER BY week) AS change
FROM weekly
"""


RISING_TERMS_SQL = r"""
WITH a AS (SELECT article_id, date_trunc('week', published_at)::DATE AS week,
                  list_distinct(regexp_extract_all(lower(concat_ws(' ', title, text)), '[\p{L}\p{Nd}]+')) AS words
           FROM news_articles WHERE published_at IS NOT NULL),
w AS (SELECT week, count(*) AS n, (SELECT count(*) FROM a b WHERE b.week < a.week AND b.week >= a.week - 28) AS m FROM a GROUP BY week),
t AS (SELECT week, unnest(words) AS word FROM a),
c AS (SELECT week, word, count(*) AS now FROM t GROUP BY ALL),
s AS (SELECT c.*, n, m, coalesce((SELECT sum(now) FROM c b WHERE b.word = c.word AND b.week < c.week AND b.week >= c.week - 28), 0)::BIGINT AS before
      FROM c JOIN w USING (week) WHERE m > 0)
SELECT week, row_number() OVER (PARTITION BY week ORDER BY now * m - before * n DESC, word) AS rank, word,
       now / n AS share, before / m AS earlier_share, (now * m - before * n) / (n * m) AS rise
FROM s WHERE now * m > before * n QUALIFY rank <= 10
"""
