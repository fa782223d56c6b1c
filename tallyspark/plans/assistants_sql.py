"""Reference SQL (DuckDB dialect) for the order quotes, used by the tests."""

QUOTE_FLOWER_ORDERS_SQL = r"""
WITH m AS (
  SELECT DISTINCT update_id, message.chat.id AS telegram_id, message.text AS text,
         to_timestamp(message.date) AS ts
  FROM chat_updates WHERE bot = 'shop' AND message IS NOT NULL AND message.text IS NOT NULL),
l AS (SELECT *, unnest(string_split_regex(lower(text), '\s+(?:and|и)\s+|[;+\n]')) AS part FROM m),
k AS (
  SELECT *,
    CASE WHEN contains(part, 'комнатн') OR contains(part, 'house plant') THEN 'house_plant'
         WHEN contains(part, 'цветущ') OR contains(part, 'flowering') THEN 'flowering_plant'
         WHEN contains(part, 'тюльпан') OR contains(part, 'tulip') THEN 'tulip'
         WHEN contains(part, 'новогодн') OR contains(part, 'new year') THEN 'new_year'
         WHEN contains(part, 'букет') OR contains(part, 'bouquet') THEN 'bouquet' END AS product
  FROM l),
o AS (
  SELECT update_id, telegram_id, ts, product,
    coalesce(TRY_CAST(nullif(regexp_extract(part, '([0-9]+)\s*(шт|pcs|pieces)', 1), '') AS INTEGER),
             CASE WHEN count(product) OVER (PARTITION BY update_id, telegram_id, ts, text) = 1
                  THEN TRY_CAST(nullif(regexp_extract(lower(text), '([0-9]+)\s*(шт|pcs|pieces)', 1), '') AS INTEGER) END,
             1) AS quantity,
    contains(lower(text), 'срочн') OR contains(lower(text), 'сегодня') OR contains(lower(text), 'express')
      OR contains(lower(text), 'today') AS express,
    TRY_CAST(nullif(regexp_extract(lower(text), '(budget|бюджет)\D{0,3}([0-9]+)', 2), '') AS INTEGER) AS budget,
    month(timezone('Europe/Moscow', ts)) AS mon
  FROM k),
p AS (
  SELECT *,
    CAST(CASE product WHEN 'house_plant' THEN 300 WHEN 'flowering_plant' THEN 500
         ELSE least(greatest(coalesce(budget, 1500), 1500), 15000) END AS DECIMAL(12,2)) AS unit_price,
    CASE WHEN product = 'tulip' AND mon BETWEEN 3 AND 5 THEN 0.10
         WHEN product = 'new_year' AND mon IN (12, 1, 2) THEN 0.15 ELSE 0.0 END AS discount
  FROM o WHERE product IS NOT NULL),
g AS (SELECT *, CAST(round(CAST(unit_price AS DOUBLE) * quantity * (1 - discount), 2) AS DECIMAL(12,2)) AS goods FROM p)
SELECT update_id, telegram_id, product, quantity, unit_price, discount, goods,
       CAST(CASE WHEN goods >= 3000 THEN 0 ELSE 300 END AS DECIMAL(12,2)) AS delivery_fee,
       CAST(CASE WHEN express THEN 300 ELSE 0 END AS DECIMAL(12,2)) AS express_fee,
       CAST(goods + CASE WHEN goods >= 3000 THEN 0 ELSE 300 END + CASE WHEN express THEN 300 ELSE 0 END
            AS DECIMAL(12,2)) AS total,
       goods >= 5000 AS instalments
FROM g
"""
