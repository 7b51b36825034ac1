-- Verdict of every login on every granted (object, action) pair.
WITH logins AS (SELECT DISTINCT login FROM principals),
pairs AS (SELECT DISTINCT object_name, action_name FROM role_grants),
flags AS (
    SELECT p.login, g.object_name, g.action_name,
           bool_or(upper(trim(g.effect)) = 'DENY') AS has_deny, bool_or(upper(trim(g.effect)) = 'GRANT') AS has_grant
    FROM (SELECT DISTINCT login, role_name FROM principals) p JOIN role_grants g ON g.role_name = p.role_name
    GROUP BY ALL
),
admins AS (SELECT DISTINCT login FROM principals WHERE role_name IN ('sysadmin', 'dbo'))
SELECT l.login, p.object_name, p.action_name,
       CASE WHEN l.login IN (SELECT login FROM admins) THEN 'allowed'
            WHEN coalesce(f.has_deny, false) THEN 'denied'
            WHEN coalesce(f.has_grant, false) THEN 'allowed'
            ELSE 'not granted' END AS verdict
FROM logins l CROSS JOIN pairs p
LEFT JOIN flags f ON f.login = l.login AND f.object_name = p.object_name AND f.action_name = p.action_name
