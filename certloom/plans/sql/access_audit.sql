-- Verdict of every logged call under the role grants.
WITH roles AS (SELECT DISTINCT lower(login) AS lk, role_name FROM principals),
flags AS (
    SELECT r.lk, g.object_name, g.action_name,
           bool_or(upper(trim(g.effect)) = 'DENY') AS has_deny, bool_or(upper(trim(g.effect)) = 'GRANT') AS has_grant
    FROM roles r JOIN role_grants g ON g.role_name = r.role_name GROUP BY ALL
),
admins AS (SELECT DISTINCT lk FROM roles WHERE role_name IN ('sysadmin', 'dbo')),
judged AS (
    SELECT c.call_id, c.called_at, c.login, c.object_name, c.action_name,
           CASE WHEN c.lk IN (SELECT lk FROM admins) THEN 'allowed'
                WHEN coalesce(f.has_deny, false) THEN 'denied'
                WHEN coalesce(f.has_grant, false) THEN 'allowed'
                ELSE 'not granted' END AS verdict
    FROM (SELECT DISTINCT *, lower(login) AS lk FROM procedure_calls) c
    LEFT JOIN flags f ON f.lk = c.lk AND f.object_name = c.object_name AND f.action_name = c.action_name
)
SELECT call_id, login, object_name, action_name, verdict FROM judged
