"""Reference SQL (DuckDB dialect) for the chat-bot jobs, used by the tests."""

SHOP_MESSAGES_CTE = r"""
m AS (
  SELECT DISTINCT ON (update_id) update_id, message.chat.id AS telegram_id,
         message."from".username AS username, message.text AS text,
         to_timestamp(message.date) AS ts
  FROM chat_updates WHERE bot = 'shop' AND message IS NOT NULL)
"""

FLATTEN_CHAT_UPDATES_SQL = r"""
SELECT DISTINCT ON (update_id) update_id, bot, message.chat.id AS telegram_id,
       message."from".username AS username, message.text AS message,
       to_timestamp(message.date) AS ts
FROM chat_updates WHERE message IS NOT NULL
"""

VALIDATE_CHAT_UPDATES_SQL = r"""
WITH g AS (
  SELECT update_id, count(*) AS copies, any_value(bot) AS bot,
         any_value(message) AS m, any_value(callback_query) AS c
  FROM chat_updates GROUP BY update_id),
r AS (
  SELECT update_id, bot, copies,
    CASE WHEN m IS NULL AND c IS NULL THEN 'no_payload'
         WHEN m IS NOT NULL AND c IS NOT NULL THEN 'both_payloads'
         WHEN (m IS NOT NULL AND m.chat.id IS NULL) OR (c IS NOT NULL AND c."from".id IS NULL) THEN 'no_chat'
         WHEN m IS NOT NULL AND m.date IS NULL THEN 'no_time'
         WHEN (m IS NOT NULL AND m.text IS NULL AND m.document IS NULL)
           OR (c IS NOT NULL AND c.data IS NULL) THEN 'empty' END AS reason
  FROM g)
SELECT update_id, bot, copies, reason IS NULL AS valid, reason FROM r
"""

FLAG_KNOWN_CONTACTS_SQL = "WITH " + SHOP_MESSAGES_CTE + r"""
SELECT update_id, telegram_id,
       row_number() OVER (PARTITION BY telegram_id ORDER BY ts, update_id) > 1 AS known
FROM m
"""

CONTACT_LEDGER_SQL = "WITH " + SHOP_MESSAGES_CTE + r"""
SELECT telegram_id, arg_min_null(username, (ts, update_id)) AS username,
       arg_max_null(text, (ts, update_id)) AS message,
       min(ts) AS first_message_at, max(ts) AS last_message_at,
       count(*) AS repeat_count, count(*) > 1 AS is_repeat
FROM m GROUP BY telegram_id
"""

CONVERSATION_CONTEXT_SQL = "WITH " + SHOP_MESSAGES_CTE + r"""
SELECT update_id, telegram_id,
       coalesce(list(text) OVER (PARTITION BY telegram_id ORDER BY ts, update_id
                                 ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING), []) AS context,
       CAST(len(coalesce(list(text) OVER (PARTITION BY telegram_id ORDER BY ts, update_id
                                 ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING), [])) AS INTEGER) AS context_size
FROM m WHERE text IS NOT NULL
"""

DAILY_QUOTA_SQL = r"""
WITH r AS (
  SELECT DISTINCT ON (update_id) update_id, callback_query."from".id AS user_id, received_at
  FROM chat_updates WHERE bot = 'contracts' AND callback_query.data = 'btn_analyze_start'),
d AS (SELECT *, CAST(timezone('Europe/Moscow', received_at) AS DATE) AS local_date FROM r),
s AS (
  SELECT update_id, user_id, local_date,
         CAST(row_number() OVER (PARTITION BY user_id, local_date ORDER BY received_at, update_id) AS INTEGER) AS seq
  FROM d)
SELECT update_id, user_id, local_date, seq, seq <= 3 AS allowed FROM s
"""

SESSION_STATES_SQL = r"""
WITH RECURSIVE e AS (
  SELECT DISTINCT ON (update_id) update_id,
         coalesce(callback_query."from".id, message.chat.id) AS user_id,
         coalesce(callback_query.data,
                  CASE WHEN message.document IS NOT NULL THEN 'file'
                       WHEN message.text IS NOT NULL THEN 'text' END) AS event,
         received_at
  FROM chat_updates WHERE bot = 'contracts'),
o AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY received_at, update_id) AS rn FROM e),
t(st, ev, nx) AS (VALUES ('IDLE', 'btn_add_text', 'AWAITING_TEXT'), ('AWAITING_TEXT', 'text', 'TEXT_ENTERED'),
   ('IDLE', 'btn_add_file', 'AWAITING_FILE'), ('AWAITING_FILE', 'file', 'FILE_UPLOADED'),
   ('IDLE', 'btn_analyze_start', 'ANALYZING'), ('TEXT_ENTERED', 'btn_analyze_start', 'ANALYZING'),
   ('FILE_UPLOADED', 'btn_analyze_start', 'ANALYZING'), ('ANALYZING', 'done', 'IDLE')),
walk AS (
  SELECT o.user_id, o.rn, o.update_id, o.event, 'IDLE' AS state_before,
         coalesce((SELECT nx FROM t WHERE t.st = 'IDLE' AND t.ev = o.event), 'IDLE') AS state_after,
         (SELECT nx FROM t WHERE t.st = 'IDLE' AND t.ev = o.event) IS NOT NULL AS accepted
  FROM o WHERE o.rn = 1
  UNION ALL
  SELECT o.user_id, o.rn, o.update_id, o.event, w.state_after,
         coalesce((SELECT nx FROM t WHERE t.st = w.state_after AND t.ev = o.event), w.state_after),
         (SELECT nx FROM t WHERE t.st = w.state_after AND t.ev = o.event) IS NOT NULL
  FROM walk w JOIN o ON o.user_id IS NOT DISTINCT FROM w.user_id AND o.rn = w.rn + 1)
SELECT update_id, user_id, event, state_before, state_after, accepted FROM walk
"""

FIXED_CHUNKS_SQL = r"""
WITH d AS (
  SELECT DISTINCT ON (update_id) update_id, message.text AS text
  FROM chat_updates WHERE bot = 'contracts' AND message.text IS NOT NULL),
s AS (
  SELECT update_id, text,
         unnest(range(0, greatest(length(text) - 300 - 1, 0) + 1, 1700)) AS start
  FROM d WHERE length(text) > 0)
SELECT update_id, CAST(start // 1700 AS INTEGER) AS chunk_no, CAST(start AS INTEGER) AS start,
       substr(text, start + 1, 2000) AS chunk
FROM s
"""

BUDGET_MESSAGES_CTE = r"""
m AS (
  SELECT DISTINCT ON (update_id) update_id, message.chat.id AS telegram_id, message.text AS text,
         to_timestamp(message.date) AS ts
  FROM chat_updates WHERE bot = 'budget' AND message.text IS NOT NULL),
md AS (
  SELECT *, CASE WHEN lag(regexp_replace(text, '^\s+|\s+$', '', 'g') = '/setlimit')
                      OVER (PARTITION BY telegram_id ORDER BY ts, update_id) THEN 'setlimit'
                 ELSE 'base' END AS mode_before,
         regexp_replace(text, '^\s+|\s+$', '', 'g') AS t
  FROM m)
"""

NUMBER_RE = r"[0-9]+(?: [0-9]{3})*(?:[.,][0-9]{1,2})?"

DIALOGUE_MODE_AT_MESSAGE_SQL = "WITH " + BUDGET_MESSAGES_CTE + r"""
SELECT update_id, telegram_id, mode_before,
       CASE WHEN mode_before = 'setlimit' AND regexp_full_match(t, '""" + NUMBER_RE + r"""')
            THEN CAST(replace(replace(t, ' ', ''), ',', '.') AS DECIMAL(18,2)) END AS limit_value
FROM md
"""

EXTRACT_EXPENSES_SQL = "WITH " + BUDGET_MESSAGES_CTE + r""",
x AS (SELECT *, regexp_extract(text, '""" + NUMBER_RE + r"""', 0) AS num FROM md)
SELECT update_id, telegram_id, ts,
       nullif(lower(regexp_replace(substr(text, 1, strpos(text, num) - 1), '^\s+|\s+$', '', 'g')), '') AS item,
       CAST(replace(replace(num, ' ', ''), ',', '.') AS DECIMAL(18,2)) AS amount
FROM x WHERE mode_before = 'base' AND NOT starts_with(t, '/') AND num <> ''
"""

EXTRACT_ISSUE_COMMANDS_SQL = r"""
WITH m AS (
  SELECT DISTINCT ON (update_id) update_id, message.chat.id AS telegram_id, message.text AS t
  FROM chat_updates WHERE bot = 'issues' AND message.text IS NOT NULL),
x AS (
  SELECT *,
    coalesce(regexp_matches(t, '^create issue:(.*) in repo (\S+)$', 'is'), false)
      OR coalesce(regexp_matches(t, '^создай issue:(.*) в репо (\S+)$', 'is'), false) AS c,
    coalesce(regexp_matches(t, '^get issue ([0-9]+) from repo (\S+)$', 'is'), false)
      OR coalesce(regexp_matches(t, '^покажи issue #([0-9]+) в репо (\S+)$', 'is'), false) AS g
  FROM m)
SELECT update_id, telegram_id,
       CASE WHEN c THEN 'create' WHEN g THEN 'get' END AS action,
       CASE WHEN c THEN coalesce(nullif(regexp_extract(t, '(?is)^create issue:(.*) in repo (\S+)$', 2), ''),
                                 regexp_extract(t, '(?is)^создай issue:(.*) в репо (\S+)$', 2))
            WHEN g THEN coalesce(nullif(regexp_extract(t, '(?is)^get issue ([0-9]+) from repo (\S+)$', 2), ''),
                                 regexp_extract(t, '(?is)^покажи issue #([0-9]+) в репо (\S+)$', 2)) END AS repo,
       CASE WHEN c THEN trim(coalesce(nullif(regexp_extract(t, '(?is)^create issue:(.*) in repo (\S+)$', 1), ''),
                                      regexp_extract(t, '(?is)^создай issue:(.*) в репо (\S+)$', 1))) END AS title,
       CASE WHEN g THEN CAST(coalesce(nullif(regexp_extract(t, '(?is)^get issue ([0-9]+) from repo (\S+)$', 1), ''),
                                      regexp_extract(t, '(?is)^покажи issue #([0-9]+) в репо (\S+)$', 1)) AS BIGINT) END AS number
FROM x
"""

MONTHLY_BUDGET_STATUS_SQL = r"""
WITH e AS (SELECT DISTINCT ON (entry_id) * FROM expense_entries),
b AS (SELECT TIMESTAMPTZ '2024-03-20 00:00:00+00' AS at,
             timezone('Europe/Moscow', date_trunc('month', timezone('Europe/Moscow', TIMESTAMPTZ '2024-03-20 00:00:00+00'))) AS lo),
s AS (
  SELECT user_id, lower(trim(category)) AS category, CAST(sum(amount) AS DECIMAL(28,2)) AS spent
  FROM e, b WHERE kind = 'expense' AND ts >= b.lo AND ts < b.at AND amount IS NOT NULL
  GROUP BY ALL),
l AS (
  SELECT user_id, arg_max_null(amount, (ts, entry_id)) AS monthly_limit
  FROM e, b WHERE kind = 'limit' AND ts <= b.at GROUP BY user_id),
t AS (SELECT *, CAST(sum(spent) OVER (PARTITION BY user_id) AS DECIMAL(28,2)) AS user_total FROM s)
SELECT t.user_id, t.category, t.spent, t.user_total, l.monthly_limit,
       CAST(l.monthly_limit - t.user_total AS DECIMAL(29,2)) AS remaining,
       t.user_total > l.monthly_limit AS over_limit
FROM t LEFT JOIN l USING (user_id)
"""

DAILY_SPEND_REPORT_SQL = r"""
WITH e AS (SELECT DISTINCT ON (entry_id) * FROM expense_entries),
b AS (SELECT timezone('Europe/Moscow', CAST(CAST(timezone('Europe/Moscow', TIMESTAMPTZ '2024-03-20 00:00:00+00') AS DATE) - 1 AS TIMESTAMP)) AS lo,
             timezone('Europe/Moscow', CAST(CAST(timezone('Europe/Moscow', TIMESTAMPTZ '2024-03-20 00:00:00+00') AS DATE) AS TIMESTAMP)) AS hi)
SELECT user_id, lower(trim(category)) AS category, CAST(sum(amount) AS DECIMAL(28,2)) AS spent,
       count(*) AS entries
FROM e, b WHERE kind = 'expense' AND ts >= b.lo AND ts < b.hi
GROUP BY ALL
"""

PERIODIC_SPEND_SQL = r"""
WITH e AS (SELECT DISTINCT ON (entry_id) * FROM expense_entries)
SELECT user_id, CAST(timezone('Europe/Moscow', ts) AS DATE) AS local_date,
       CAST(sum(amount) AS DECIMAL(28,2)) AS spent, count(*) AS entries
FROM e WHERE kind = 'expense' AND amount IS NOT NULL GROUP BY ALL
"""

CONVERSATION_CONTEXT_STREAM_SQL = "WITH " + SHOP_MESSAGES_CTE.replace(
    "to_timestamp(message.date) AS ts", "to_timestamp(message.date) AS ts, received_at") + r"""
SELECT update_id, telegram_id,
       coalesce(list(text) OVER (PARTITION BY telegram_id ORDER BY received_at, update_id
                                 ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING), []) AS context,
       coalesce(ts < max(ts) OVER (PARTITION BY telegram_id ORDER BY received_at, update_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS late
FROM m WHERE text IS NOT NULL
"""

# Parsed issue commands, marked by whether the chat has a stored grant.
AUTHORIZED_ISSUE_REQUESTS_SQL = f"""
SELECT c.*, c.telegram_id IN (SELECT user_id FROM issue_grants WHERE user_id IS NOT NULL) AS authorized
FROM ({EXTRACT_ISSUE_COMMANDS_SQL}) c WHERE c.action IS NOT NULL
"""

BUDGET_STATUS_REPLIES_SQL = """
WITH asked AS (
  SELECT DISTINCT update_id, message.chat.id AS user_id, to_timestamp(message.date) AS asked_at
  FROM chat_updates WHERE bot = 'budget' AND trim(message.text, E' \\t\\n\\r') IN ('/status', '/report')),
ledger AS (SELECT DISTINCT entry_id, user_id, ts, kind, amount FROM expense_entries),
answered AS (
  SELECT a.*, coalesce(sum(e.amount), 0) AS spent, count(e.entry_id) AS entries
  FROM asked a LEFT JOIN ledger e ON e.user_id = a.user_id AND e.kind = 'expense' AND e.ts < a.asked_at
   AND date_trunc('month', e.ts AT TIME ZONE 'Europe/Moscow') = date_trunc('month', a.asked_at AT TIME ZONE 'Europe/Moscow')
  GROUP BY ALL),
limits AS (
  SELECT a.update_id, arg_max_null(l.amount, (l.ts, l.entry_id)) AS monthly_limit
  FROM asked a JOIN ledger l ON l.user_id = a.user_id AND l.kind = 'limit' AND l.ts <= a.asked_at GROUP BY ALL)
SELECT update_id, user_id, asked_at, spent, entries, monthly_limit, monthly_limit - spent AS remaining
FROM answered LEFT JOIN limits USING (update_id)
"""


BOT_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT bot, coalesce(message.chat.id, callback_query."from".id) AS chat, date_trunc('week', received_at)::DATE AS week FROM chat_updates),
f AS (SELECT *, min(week) OVER (PARTITION BY bot, chat) AS first_week FROM a WHERE chat IS NOT NULL),
c AS (SELECT bot, first_week, count(DISTINCT chat) AS chats FROM f GROUP BY ALL)
SELECT bot, first_week, ((week - first_week) // 7)::INTEGER AS weeks_later, chats, count(*) AS active, count(*) / chats AS retention
FROM f JOIN c USING (bot, first_week) GROUP BY bot, first_week, week, chats
"""

BUDGET_LIMIT_ALERTS_SQL = """
WITH e AS (SELECT DISTINCT entry_id, user_id, ts, kind, amount, date_trunc('month', timezone('Europe/Moscow', ts))::DATE AS month
           FROM expense_entries WHERE kind IN ('expense', 'limit')),
s AS (SELECT *, coalesce(sum(amount) FILTER (kind = 'expense') OVER (PARTITION BY user_id, month ORDER BY ts, entry_id), 0) AS spent,
             (SELECT arg_max_null(l.amount, (l.ts, l.entry_id)) FROM e l
              WHERE l.kind = 'limit' AND l.user_id = e.user_id AND (l.ts, l.entry_id) <= (e.ts, e.entry_id)) AS monthly_limit FROM e)
SELECT user_id, month, entry_id, ts, spent, monthly_limit FROM s WHERE spent > monthly_limit
QUALIFY row_number() OVER (PARTITION BY user_id, month ORDER BY ts, entry_id) = 1
"""

BUDGET_LEDGER_SQL = "WITH " + BUDGET_MESSAGES_CTE + r""",
x AS (SELECT *, regexp_extract(text, '""" + NUMBER_RE + r"""', 0) AS num,
             mode_before = 'setlimit' AND regexp_full_match(t, '""" + NUMBER_RE + r"""') AS sets FROM md)
SELECT update_id, telegram_id AS user_id, ts, CASE WHEN sets THEN 'limit' ELSE 'expense' END AS kind,
       CASE WHEN NOT sets THEN nullif(lower(regexp_replace(substr(text, 1, strpos(text, num) - 1), '^\s+|\s+$', '', 'g')), '') END AS category,
       CAST(replace(replace(CASE WHEN sets THEN t ELSE num END, ' ', ''), ',', '.') AS DECIMAL(18,2)) AS amount, text AS note
FROM x WHERE sets OR (mode_before = 'base' AND NOT starts_with(t, '/') AND num <> '')
"""
