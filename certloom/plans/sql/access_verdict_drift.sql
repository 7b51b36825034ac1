-- Calls whose verdict under the roles held at call time differs from today's.
WITH calls AS (SELECT DISTINCT call_id, called_at, login, object_name, action_name FROM procedure_calls),
held AS (
    SELECT call_id, 'then' AS moment, role_name FROM calls c JOIN role_membership_history m
        ON lower(m.login) = lower(c.login) AND m.valid_from <= c.called_at AND coalesce(m.valid_to > c.called_at, true)
    UNION ALL
    SELECT call_id, 'today', role_name FROM calls c JOIN principals p ON lower(p.login) = lower(c.login)
),
judged AS (
    SELECT call_id, m.moment,
           CASE WHEN bool_or(h.role_name IN ('sysadmin', 'dbo')) THEN 'allowed'
                WHEN bool_or(upper(g.effect) = 'DENY') THEN 'denied'
                WHEN bool_or(upper(g.effect) = 'GRANT') THEN 'allowed'
                ELSE 'not granted' END AS verdict
    FROM calls c CROSS JOIN (VALUES ('then'), ('today')) m(moment)
    LEFT JOIN held h USING (call_id, moment)
    LEFT JOIN role_grants g ON g.role_name = h.role_name AND g.object_name = c.object_name AND g.action_name = c.action_name
    GROUP BY ALL
)
SELECT c.*, a.verdict AS verdict_then, b.verdict AS verdict_today
FROM calls c JOIN judged a ON a.call_id = c.call_id AND a.moment = 'then' JOIN judged b ON b.call_id = c.call_id AND b.moment = 'today'
WHERE a.verdict <> b.verdict
