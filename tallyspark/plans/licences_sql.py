"""Reference SQL (DuckDB dialect) for the licence-desk jobs, used by the tests.

Each constant computes the same rows as the job of the same name, over views
named after the stored tables.
"""

LICENCE_REQUESTS_CTE = r"""
upd AS (
  SELECT DISTINCT ON (update_id) *
  FROM chat_updates
  WHERE bot = 'licence' AND message IS NOT NULL AND message.text IS NOT NULL),
parsed AS (
  SELECT update_id, message.chat.id AS telegram_id, to_timestamp(message.date) AS ts,
         regexp_replace(regexp_extract(message.text, '^\s*(\S+)', 1), '@.*$', '') AS name,
         regexp_extract(message.text, '(?s)^\s*\S+\s+(.*?)\s*$', 1) AS rest
  FROM upd),
req AS (
  SELECT update_id, telegram_id, ts,
         CASE WHEN name IN ('/createvm', '/myresources', '/vmdetails', '/softwarecatalog',
                            '/delete', '/optimize', '/checkidle', '/help')
              THEN substr(name, 2) END AS command,
         CASE WHEN name IN ('/createvm', '/myresources', '/vmdetails', '/softwarecatalog',
                            '/delete', '/optimize', '/checkidle', '/help')
              THEN nullif(rest, '') END AS argument
  FROM parsed)
"""

ROUTE_LICENCE_COMMANDS_SQL = "WITH " + LICENCE_REQUESTS_CTE + r"""
SELECT update_id, telegram_id, ts, command,
       CASE command WHEN 'createvm' THEN 'create'
                    WHEN 'myresources' THEN 'view' WHEN 'vmdetails' THEN 'view'
                    WHEN 'softwarecatalog' THEN 'view'
                    WHEN 'optimize' THEN 'analyse' WHEN 'checkidle' THEN 'analyse'
                    WHEN 'delete' THEN 'delete' WHEN 'help' THEN 'help'
                    ELSE 'user_input' END AS route,
       argument
FROM req
"""

LOOKUP_REQUEST_USERS_SQL = "WITH " + LICENCE_REQUESTS_CTE + r"""
SELECT r.update_id, u.user_id, u.username, u.full_name, u.email, u.organization,
       u.license_type, u.license_limit, u.registered_at, u.telegram_id
FROM req r JOIN license_users u ON r.telegram_id = u.telegram_id
"""

LIST_USER_VMS_SQL = "WITH " + LICENCE_REQUESTS_CTE + r"""
SELECT r.update_id, v.vm_id, v.vm_name, v.software_installed, v.status, v.created_at,
       v.last_active, v.cpu_usage_avg, v.ram_usage_avg, v.usage_hours_week,
       v.inactivity_days, v.monthly_cost
FROM req r JOIN license_users u ON r.telegram_id = u.telegram_id
JOIN virtual_machines v ON v.user_id = u.user_id
WHERE r.command = 'myresources'
ORDER BY r.update_id, v.created_at DESC NULLS FIRST, v.vm_id
"""

SEARCH_USER_VMS_SQL = "WITH " + LICENCE_REQUESTS_CTE + r"""
SELECT r.update_id, v.vm_id, v.vm_name, v.status, v.monthly_cost, v.cpu_usage_avg,
       v.ram_usage_avg, v.created_at
FROM req r JOIN license_users u ON r.telegram_id = u.telegram_id
JOIN virtual_machines v ON v.user_id = u.user_id
WHERE r.command = 'vmdetails' AND r.argument IS NOT NULL
  AND (CAST(v.vm_id AS VARCHAR) = r.argument
       OR lower(v.vm_name) LIKE '%' || replace(lower(r.argument), '\', '\\') || '%' ESCAPE '\')
"""

DELETE_VM_REQUESTS_SQL = "WITH " + LICENCE_REQUESTS_CTE + r""",
d AS (
  SELECT update_id, telegram_id,
         CASE WHEN regexp_full_match(argument, '[0-9]+') THEN TRY_CAST(argument AS BIGINT) END AS vm_id
  FROM req WHERE command = 'delete'),
j AS (
  SELECT d.update_id, v.vm_name, v.monthly_cost, v.vm_id IS NOT NULL AS found,
         EXISTS (SELECT 1 FROM license_users u
                 WHERE u.telegram_id = d.telegram_id AND u.user_id = v.user_id) AS owner
  FROM d LEFT JOIN virtual_machines v ON v.vm_id = d.vm_id)
SELECT update_id, found AND owner AS success,
       CASE WHEN NOT found THEN 'VM not found' WHEN NOT owner THEN 'Access denied'
            ELSE 'VM deleted' END AS message,
       vm_name, monthly_cost
FROM j
"""

CREATE_VM_REQUESTS_SQL = "WITH " + LICENCE_REQUESTS_CTE + r""",
c AS (
  SELECT r.update_id, r.ts, r.argument, u.user_id, u.license_limit
  FROM req r LEFT JOIN license_users u ON r.telegram_id = u.telegram_id
  WHERE r.command = 'createvm'),
ids AS (
  SELECT update_id, TRY_CAST(unnest(regexp_extract_all(coalesce(argument, ''), '[0-9]+')) AS INTEGER) AS sid,
         generate_subscripts(regexp_extract_all(coalesce(argument, ''), '[0-9]+'), 1) AS pos
  FROM c),
kept AS (
  SELECT ids.update_id, ids.sid, min(ids.pos) AS pos, any_value(s.name) AS name,
         any_value(s.cost_per_month) AS cost
  FROM ids JOIN software_catalog s ON s.software_id = ids.sid
  GROUP BY ids.update_id, ids.sid),
per_req AS (
  SELECT update_id, arg_min(name, pos) AS first_name, sum(cost) AS cost FROM kept GROUP BY update_id),
stored AS (SELECT user_id, count(*) AS n FROM virtual_machines GROUP BY user_id),
base AS (
  SELECT c.*, p.first_name, p.cost, coalesce(s.n, 0) AS stored,
         coalesce(c.license_limit, 3) AS lim
  FROM c LEFT JOIN per_req p USING (update_id) LEFT JOIN stored s USING (user_id)),
ranked AS (
  SELECT update_id, row_number() OVER (PARTITION BY user_id ORDER BY ts, update_id) AS rk
  FROM base WHERE user_id IS NOT NULL AND first_name IS NOT NULL),
dec AS (
  SELECT b.*, b.user_id IS NOT NULL AND b.first_name IS NOT NULL AND b.stored + r.rk <= b.lim AS admitted
  FROM base b LEFT JOIN ranked r USING (update_id))
SELECT update_id, user_id, coalesce(admitted, false) AS admitted,
       CASE WHEN user_id IS NULL THEN 'unknown_user'
            WHEN first_name IS NULL THEN 'no_software'
            WHEN NOT admitted THEN 'limit_reached' ELSE 'admitted' END AS reason,
       CASE WHEN admitted THEN 'VM-' || user_id || '-' || lpad(CAST(update_id % 1000000 AS VARCHAR), 6, '0')
                               || '-' || upper(substr(first_name, 1, 3)) END AS vm_name,
       CASE WHEN admitted THEN CAST(cost AS DECIMAL(20,2)) END AS monthly_cost
FROM dec
"""

LICENCE_OPTIMIZATION_REPORT_SQL = "WITH " + LICENCE_REQUESTS_CTE + r""",
adv AS (
  SELECT *, CASE WHEN inactivity_days > 3 THEN 'delete'
                 WHEN cpu_usage_avg > 80 OR ram_usage_avg > 80 THEN 'upsize'
                 WHEN cpu_usage_avg < 20 AND ram_usage_avg < 20 THEN 'downsize'
                 ELSE 'keep' END AS advice
  FROM virtual_machines)
SELECT r.update_id, u.user_id,
       count(a.vm_id) AS vms,
       count(*) FILTER (WHERE a.inactivity_days > 3) AS idle_vms,
       count(*) FILTER (WHERE a.advice = 'delete') AS to_delete,
       count(*) FILTER (WHERE a.advice = 'upsize') AS to_upsize,
       count(*) FILTER (WHERE a.advice = 'downsize') AS to_downsize,
       CAST(coalesce(sum(a.monthly_cost) FILTER (WHERE a.advice = 'delete'), 0) AS DECIMAL(20,2)) AS saving
FROM req r JOIN license_users u ON r.telegram_id = u.telegram_id
LEFT JOIN adv a ON a.user_id = u.user_id
WHERE r.command IN ('optimize', 'checkidle')
GROUP BY r.update_id, u.user_id
"""

USER_VMS_DETAIL_SQL = r"""
SELECT v.vm_id, v.vm_name, v.user_id, u.username, u.telegram_id, v.status, v.monthly_cost,
       v.cpu_usage_avg, v.ram_usage_avg, v.usage_hours_week, v.inactivity_days, v.created_at,
       v.last_active, v.software_installed
FROM virtual_machines v JOIN license_users u ON v.user_id = u.user_id
ORDER BY v.created_at DESC NULLS FIRST, v.vm_id
"""

ORPHAN_VMS_SQL = r"""
SELECT vm_id, user_id, vm_name FROM virtual_machines v
WHERE NOT EXISTS (SELECT 1 FROM license_users u WHERE u.user_id = v.user_id)
"""

USER_STATS_SQL = r"""
SELECT u.user_id, u.username, u.telegram_id, u.license_type, u.license_limit,
       count(v.vm_id) AS current_vm_count,
       CAST(sum(v.monthly_cost) AS DECIMAL(20,2)) AS total_monthly_cost,
       count(*) FILTER (WHERE v.status = 'active') AS active_vms,
       count(*) FILTER (WHERE v.status = 'idle') AS idle_vms,
       count(*) FILTER (WHERE v.status = 'stopped') AS stopped_vms
FROM license_users u LEFT JOIN virtual_machines v ON v.user_id = u.user_id
GROUP BY ALL
"""

LICENSE_USAGE_SQL = r"""
WITH per_user AS (
  SELECT u.user_id, u.license_type, u.license_limit, count(v.vm_id) AS vms,
         sum(v.monthly_cost) AS cost
  FROM license_users u LEFT JOIN virtual_machines v ON v.user_id = u.user_id
  GROUP BY u.user_id, u.license_type, u.license_limit)
SELECT license_type, count(*) AS users, CAST(sum(vms) AS BIGINT) AS vms,
       CAST(sum(license_limit) AS BIGINT) AS limit_total,
       CASE WHEN sum(license_limit) IS NULL OR sum(license_limit) = 0 THEN NULL
            ELSE sum(vms) / sum(license_limit) END AS utilisation,
       CAST(coalesce(sum(cost), 0) AS DECIMAL(20,2)) AS monthly_cost
FROM per_user GROUP BY license_type
"""

IDLE_VMS_SQL = r"""
SELECT vm_id, user_id, vm_name, status, inactivity_days, monthly_cost
FROM virtual_machines WHERE inactivity_days > 3
"""

RESOURCE_ADVICE_SQL = r"""
SELECT vm_id, user_id, advice, advice = 'upsize' AND NOT coalesce(alert_sent, false) AS alert
FROM (SELECT *, CASE WHEN inactivity_days > 3 THEN 'delete'
                     WHEN cpu_usage_avg > 80 OR ram_usage_avg > 80 THEN 'upsize'
                     WHEN cpu_usage_avg < 20 AND ram_usage_avg < 20 THEN 'downsize'
                     ELSE 'keep' END AS advice
      FROM virtual_machines)
"""

PRICE_VM_SOFTWARE_SQL = r"""
WITH ids AS (
  SELECT vm_id,
         list_sort(list_distinct(list_filter(
             list_transform(regexp_extract_all(coalesce(software_installed, ''), '[0-9]+'),
                            lambda x: TRY_CAST(x AS INTEGER)), lambda x: x IS NOT NULL))) AS software_ids
  FROM virtual_machines),
ex AS (SELECT vm_id, unnest(software_ids) AS sid FROM ids),
priced AS (
  SELECT ex.vm_id,
         coalesce(string_agg(s.name, ', ' ORDER BY ex.sid) FILTER (WHERE s.name IS NOT NULL), '') AS software_names,
         CAST(coalesce(sum(s.cost_per_month), 0) AS DECIMAL(20,2)) AS software_cost,
         CAST(count(*) FILTER (WHERE s.software_id IS NULL) AS INTEGER) AS unknown_ids
  FROM ex LEFT JOIN software_catalog s ON s.software_id = ex.sid
  GROUP BY ex.vm_id)
SELECT i.vm_id, i.software_ids, coalesce(p.software_names, '') AS software_names,
       coalesce(p.software_cost, CAST(0 AS DECIMAL(20,2))) AS software_cost,
       coalesce(p.unknown_ids, 0) AS unknown_ids
FROM ids i LEFT JOIN priced p USING (vm_id)
"""

TABLE_COUNTS_SQL = r"""
SELECT (SELECT count(*) FROM license_users) AS users,
       (SELECT count(*) FROM software_catalog) AS software,
       (SELECT count(*) FROM virtual_machines) AS vms,
       (SELECT count(*) FROM workflow_errors) AS errors
"""

DELETE_USERS_CASCADE_SQL = r"""
SELECT u.user_id,
       (SELECT count(*) FROM virtual_machines v WHERE v.user_id = u.user_id) AS vms_deleted,
       (SELECT count(*) FROM workflow_errors e WHERE e.user_id = u.user_id) AS errors_unlinked
FROM (SELECT DISTINCT user_id FROM license_users WHERE license_type = 'trial') u
"""

VIOLATIONS_CTE = r"""
u AS (SELECT * FROM license_users),
uv AS (
  SELECT 'users' AS table_name, CAST(user_id AS VARCHAR) AS row_key, unnest(list_filter([
    CASE WHEN user_id IS NULL OR count(*) OVER (PARTITION BY user_id) > 1 THEN 'primary_key' END,
    CASE WHEN username IS NULL THEN 'not_null:username' END,
    CASE WHEN username IS NOT NULL AND count(*) OVER (PARTITION BY username) > 1 THEN 'unique:username' END,
    CASE WHEN email IS NOT NULL AND count(*) OVER (PARTITION BY email) > 1 THEN 'unique:email' END,
    CASE WHEN telegram_id IS NOT NULL AND count(*) OVER (PARTITION BY telegram_id) > 1 THEN 'unique:telegram_id' END,
    CASE WHEN length(username) > 100 THEN 'length:username' END,
    CASE WHEN length(full_name) > 255 THEN 'length:full_name' END,
    CASE WHEN length(email) > 255 THEN 'length:email' END,
    CASE WHEN length(organization) > 255 THEN 'length:organization' END,
    CASE WHEN length(license_type) > 50 THEN 'length:license_type' END], lambda x: x IS NOT NULL)) AS rule
  FROM u),
cv AS (
  SELECT 'software_catalog', CAST(software_id AS VARCHAR), unnest(list_filter([
    CASE WHEN software_id IS NULL OR count(*) OVER (PARTITION BY software_id) > 1 THEN 'primary_key' END,
    CASE WHEN name IS NULL THEN 'not_null:name' END,
    CASE WHEN length(name) > 100 THEN 'length:name' END,
    CASE WHEN length(category) > 50 THEN 'length:category' END], lambda x: x IS NOT NULL))
  FROM software_catalog),
vv AS (
  SELECT 'virtual_machines', CAST(vm_id AS VARCHAR), unnest(list_filter([
    CASE WHEN vm_id IS NULL OR count(*) OVER (PARTITION BY vm_id) > 1 THEN 'primary_key' END,
    CASE WHEN user_id IS NULL THEN 'not_null:user_id' END,
    CASE WHEN vm_name IS NULL THEN 'not_null:vm_name' END,
    CASE WHEN created_at IS NULL THEN 'not_null:created_at' END,
    CASE WHEN user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM u WHERE user_id IS NOT NULL)
         THEN 'foreign_key:user_id' END,
    CASE WHEN length(vm_name) > 255 THEN 'length:vm_name' END,
    CASE WHEN length(status) > 20 THEN 'length:status' END], lambda x: x IS NOT NULL))
  FROM virtual_machines),
allv AS (SELECT * FROM uv UNION ALL SELECT * FROM cv UNION ALL SELECT * FROM vv)
"""

CONSTRAINT_VIOLATIONS_SQL = "WITH " + VIOLATIONS_CTE + r"""
SELECT DISTINCT table_name, row_key, rule FROM allv
"""

LICENCE_TABLE_LOAD_SQL = r"""
WITH u AS (
  SELECT (user_id IS NULL OR count(*) OVER (PARTITION BY user_id) > 1)
      OR username IS NULL
      OR (username IS NOT NULL AND count(*) OVER (PARTITION BY username) > 1)
      OR (email IS NOT NULL AND count(*) OVER (PARTITION BY email) > 1)
      OR (telegram_id IS NOT NULL AND count(*) OVER (PARTITION BY telegram_id) > 1)
      OR coalesce(length(username) > 100, false) OR coalesce(length(full_name) > 255, false)
      OR coalesce(length(email) > 255, false) OR coalesce(length(organization) > 255, false)
      OR coalesce(length(license_type) > 50, false) AS bad
  FROM license_users),
c AS (
  SELECT (software_id IS NULL OR count(*) OVER (PARTITION BY software_id) > 1)
      OR name IS NULL OR coalesce(length(name) > 100, false)
      OR coalesce(length(category) > 50, false) AS bad
  FROM software_catalog),
v AS (
  SELECT (vm_id IS NULL OR count(*) OVER (PARTITION BY vm_id) > 1)
      OR user_id IS NULL OR vm_name IS NULL OR created_at IS NULL
      OR (user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM license_users WHERE user_id IS NOT NULL))
      OR coalesce(length(vm_name) > 255, false) OR coalesce(length(status) > 20, false) AS bad
  FROM virtual_machines),
r AS (
  SELECT 'users' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE bad) AS bad_rows FROM u
  UNION ALL
  SELECT 'software_catalog', count(*), count(*) FILTER (WHERE bad) FROM c
  UNION ALL
  SELECT 'virtual_machines', count(*), count(*) FILTER (WHERE bad) FROM v)
SELECT table_name, rows_read, bad_rows,
       CASE WHEN table_name = 'virtual_machines'
            THEN bad_rows = 0 AND (SELECT bad_rows = 0 FROM r WHERE table_name = 'users')
            ELSE bad_rows = 0 END AS loaded
FROM r
"""

LICENCE_LIMIT_BREACHES_SQL = r"""
WITH c AS (SELECT user_id, count(*) AS vm_count FROM virtual_machines GROUP BY user_id)
SELECT u.user_id, u.username, u.license_type, CAST(coalesce(u.license_limit, 3) AS BIGINT) AS license_limit,
       c.vm_count, c.vm_count - coalesce(u.license_limit, 3) AS excess
FROM license_users u JOIN c USING (user_id)
WHERE c.vm_count > coalesce(u.license_limit, 3)
"""

SOFTWARE_USAGE_SQL = r"""
WITH ids AS (
  SELECT vm_id, unnest(list_distinct(list_filter(
           list_transform(regexp_extract_all(coalesce(software_installed, ''), '[0-9]+'),
                          lambda x: TRY_CAST(x AS INTEGER)), lambda x: x IS NOT NULL))) AS software_id
  FROM virtual_machines),
p AS (SELECT software_id, count(*) AS vms FROM ids GROUP BY software_id)
SELECT CAST(s.software_id AS INTEGER) AS software_id, s.name, s.category,
       coalesce(p.vms, 0) AS vms,
       CAST(s.cost_per_month * coalesce(p.vms, 0) AS DECIMAL(20,2)) AS monthly_cost
FROM software_catalog s LEFT JOIN p ON p.software_id = s.software_id
"""

LICENCE_SQL_CATALOG_SQL = r"""
SELECT 'user_vms_detail' AS name, 'view' AS kind,
       (SELECT count(*) FROM virtual_machines v JOIN license_users u ON v.user_id = u.user_id) AS row_count
UNION ALL SELECT 'user_stats', 'view', (SELECT count(*) FROM license_users)
UNION ALL SELECT 'unresolved_errors', 'view', (SELECT count(*) FROM workflow_errors WHERE resolved = false)
UNION ALL SELECT 'error_stats_by_node', 'view',
       (SELECT count(*) FROM (SELECT DISTINCT node_name, error_type FROM workflow_errors
                              WHERE error_timestamp > TIMESTAMP '2024-04-01 00:00:00' - INTERVAL 7 DAYS))
UNION ALL SELECT 'error_stats_by_user', 'view',
       (SELECT count(DISTINCT e.user_id) FROM workflow_errors e JOIN license_users u ON u.user_id = e.user_id
        WHERE e.error_timestamp > TIMESTAMP '2024-04-01 00:00:00' - INTERVAL 30 DAYS)
UNION ALL SELECT 'get_user_by_telegram_id', 'function',
       (SELECT count(*) FROM license_users a JOIN license_users b ON a.telegram_id = b.telegram_id)
UNION ALL SELECT 'get_user_vms', 'function',
       (SELECT count(*) FROM license_users u JOIN virtual_machines v ON v.user_id = u.user_id)
UNION ALL SELECT 'search_vms', 'function',
       (SELECT count(*) FROM virtual_machines a JOIN virtual_machines b ON b.user_id = a.user_id
        WHERE CAST(b.vm_id AS VARCHAR) = CAST(a.vm_id AS VARCHAR)
           OR lower(b.vm_name) LIKE '%' || replace(lower(CAST(a.vm_id AS VARCHAR)), '\', '\\') || '%' ESCAPE '\')
UNION ALL SELECT 'get_software_catalog', 'function', (SELECT count(*) FROM software_catalog)
"""

SOFTWARE_CATALOG_REPLIES_SQL = """
SELECT DISTINCT u.update_id, u.message.chat.id AS telegram_id, c.software_id, c.name, c.category, c.cost_per_month,
       c.description
FROM chat_updates u CROSS JOIN software_catalog c
WHERE u.bot = 'licence' AND regexp_matches(u.message.text, '^\\s*/softwarecatalog(@\\S*)?(\\s|$)')
  AND u.message.chat.id IN (SELECT telegram_id FROM license_users)
"""

LICENCE_CHURN_SQL = """
WITH held AS (
  SELECT user_id, created_at::TIMESTAMP AS lo, NULL::TIMESTAMP AS hi FROM virtual_machines
  UNION ALL
  SELECT user_id, created_at::TIMESTAMP, removed_at FROM removed_vms WHERE removed_at > created_at::TIMESTAMP),
falls AS (
  SELECT DISTINCT user_id, hi AS fell FROM held h WHERE hi IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM held o WHERE o.user_id = h.user_id AND o.lo <= h.hi AND (o.hi IS NULL OR o.hi > h.hi)))
SELECT license_type, date_trunc('month', fell)::DATE AS month, count(DISTINCT user_id) AS lost_users
FROM falls JOIN license_users USING (user_id) GROUP BY ALL
"""


LICENCE_PEAK_USAGE_SQL = """
WITH held AS (
  SELECT user_id, created_at::TIMESTAMP AS lo, NULL::TIMESTAMP AS hi FROM virtual_machines
  UNION ALL
  SELECT user_id, created_at::TIMESTAMP, removed_at FROM removed_vms WHERE removed_at > created_at::TIMESTAMP),
typed AS (SELECT license_type, lo, hi FROM held JOIN license_users USING (user_id)),
points AS (
  SELECT license_type, lo AS moment FROM typed UNION SELECT license_type, hi FROM typed
  UNION SELECT license_type, unnest(generate_series(date_trunc('month', min(lo))::TIMESTAMP, TIMESTAMP '2024-03-31', INTERVAL 1 MONTH)) FROM typed GROUP BY 1),
counts AS (
  SELECT p.license_type, p.moment, count(*) AS n FROM points p JOIN typed t
  ON t.license_type IS NOT DISTINCT FROM p.license_type AND t.lo <= p.moment AND (t.hi IS NULL OR t.hi > p.moment)
  WHERE p.moment < TIMESTAMP '2024-04-01' GROUP BY ALL)
SELECT license_type, date_trunc('month', moment)::DATE AS month, max(n) AS peak_vms, arg_min(moment, (-n, moment)) AS peak_at FROM counts GROUP BY ALL
"""
