"""Reference SQL (DuckDB dialect) for the error-log jobs, used by the tests."""

UNRESOLVED_ERRORS_SQL = r"""
WITH d AS (
  SELECT *, epoch_us(TIMESTAMP '2024-04-01 00:00:00') - epoch_us(error_timestamp) AS us
  FROM workflow_errors WHERE resolved = false)
SELECT error_id, user_id, error_message, error_timestamp, node_name, error_type, workflow_name,
       CAST(sign(us) * ((abs(us) // 3600000000) % 24) AS INTEGER) AS hours_since_error
FROM d ORDER BY error_timestamp DESC NULLS FIRST, error_id
"""

ERROR_STATS_BY_NODE_SQL = r"""
SELECT node_name, error_type, count(*) AS error_count, max(error_timestamp) AS last_error,
       count(DISTINCT user_id) AS affected_users
FROM workflow_errors
WHERE error_timestamp > TIMESTAMP '2024-04-01 00:00:00' - INTERVAL 7 DAYS
GROUP BY node_name, error_type
ORDER BY error_count DESC, node_name NULLS FIRST, error_type NULLS FIRST
"""

ERROR_STATS_BY_USER_SQL = r"""
SELECT u.user_id, u.username, count(*) AS total_errors,
       count(*) FILTER (WHERE e.resolved = false) AS unresolved_errors,
       max(e.error_timestamp) AS last_error
FROM workflow_errors e JOIN license_users u ON u.user_id = e.user_id
WHERE e.error_timestamp > TIMESTAMP '2024-04-01 00:00:00' - INTERVAL 30 DAYS
GROUP BY u.user_id, u.username
ORDER BY total_errors DESC, u.user_id
"""

NORMALIZED_PAYLOADS_CTE = r"""
p AS (
  SELECT DISTINCT ON (payload_id) payload_id, received_at, payload,
         CASE WHEN json_valid(payload) THEN payload ELSE 'null' END AS j
  FROM error_payloads),
f AS (
  SELECT payload_id, received_at, payload,
    CASE WHEN json_type(j, '$.message') = 'VARCHAR' THEN nullif(json_extract_string(j, '$.message'), '') END AS top,
    CASE WHEN json_type(j, '$.error.message') = 'VARCHAR' THEN nullif(json_extract_string(j, '$.error.message'), '') END AS err,
    CASE WHEN json_type(j, '$.execution.error.message') = 'VARCHAR' THEN nullif(json_extract_string(j, '$.execution.error.message'), '') END AS exe,
    CASE WHEN json_type(j) = 'VARCHAR' THEN nullif(json_extract_string(j, '$'), '') END AS whole,
    CASE WHEN json_type(j, '$.error.stack') = 'VARCHAR' THEN json_extract_string(j, '$.error.stack') END AS stack_field,
    CASE WHEN json_type(j, '$.execution.lastNodeExecuted') = 'VARCHAR' THEN nullif(json_extract_string(j, '$.execution.lastNodeExecuted'), '') END AS n1,
    CASE WHEN json_type(j, '$.workflow.lastNodeExecuted') = 'VARCHAR' THEN nullif(json_extract_string(j, '$.workflow.lastNodeExecuted'), '') END AS n2,
    CASE WHEN json_type(j, '$.failingNode') = 'VARCHAR' THEN nullif(json_extract_string(j, '$.failingNode'), '') END AS n3,
    CASE WHEN json_type(j, '$.executionData.lastNodeExecuted') = 'VARCHAR' THEN nullif(json_extract_string(j, '$.executionData.lastNodeExecuted'), '') END AS n4
  FROM p),
n AS (
  SELECT payload_id, received_at,
         coalesce(top, err, exe, whole, payload) AS error_message,
         coalesce(n1, n2, n3, n4,
                  nullif(regexp_extract(coalesce(stack_field, ''), 'Node: "([^"]*)"', 1), ''),
                  'Unknown Node') AS node_name,
         CASE WHEN top IS NULL AND err IS NOT NULL THEN coalesce(stack_field, '') ELSE '' END AS error_stack
  FROM f)
"""

NORMALIZE_ERROR_PAYLOADS_SQL = "WITH " + NORMALIZED_PAYLOADS_CTE + r"""
SELECT payload_id, error_message, node_name, error_stack FROM n
"""

ERROR_ALERTS_SQL = "WITH " + NORMALIZED_PAYLOADS_CTE + r""",
esc AS (
  SELECT *, strftime(timezone('Europe/Moscow', received_at), '%d.%m.%Y, %H:%M:%S') AS local_time,
         replace(replace(replace(replace(replace(error_message, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#39;') AS msg_html,
         replace(replace(replace(replace(replace(error_stack, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#39;') AS stack_html,
         replace(replace(replace(replace(replace(node_name, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#39;') AS node_html
  FROM n)
SELECT payload_id,
       'Workflow error: ' || node_name || ' - ' || substr(error_message, 1, 30) || '...' AS subject,
       local_time,
       'Node: ' || node_name || chr(10) || 'Message: ' || error_message || chr(10) || 'Time (Moscow): ' || local_time AS text_body,
       '<h2>Workflow error</h2><p><b>Workflow:</b> licence_workflow</p><p><b>Node:</b> ' || node_html
         || '</p><p><b>Message:</b> ' || msg_html || '</p><p><b>Time (Moscow):</b> ' || local_time
         || '</p><pre>' || CASE WHEN error_stack = '' THEN '(no stack trace)' ELSE stack_html END || '</pre>' AS html_body
FROM esc
"""

# One row per requested id; unknown ids are reported as not matched.
RESOLVE_ERRORS_SQL = """
SELECT DISTINCT error_id, true AS success, error_id IN (SELECT error_id FROM workflow_errors) AS matched
FROM resolve_requests
"""


ERROR_INCIDENTS_SQL = """
WITH e AS (SELECT *, lag(error_timestamp) OVER (PARTITION BY node_name, error_type ORDER BY error_timestamp, error_id) AS before
           FROM workflow_errors WHERE error_timestamp IS NOT NULL),
i AS (SELECT *, count(*) FILTER (before IS NULL OR error_timestamp - before > INTERVAL 1 HOUR)
                OVER (PARTITION BY node_name, error_type ORDER BY error_timestamp, error_id) AS incident FROM e)
SELECT node_name, error_type, min(error_timestamp) AS started_at, max(error_timestamp) AS ended_at, count(*) AS errors,
       count(DISTINCT user_id) AS affected_users, count(*) FILTER (NOT resolved) AS unresolved
FROM i GROUP BY node_name, error_type, incident
"""
