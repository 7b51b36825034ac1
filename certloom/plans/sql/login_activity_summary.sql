-- Per login: calls, write calls, first and last call, distinct objects.
SELECT lower(login) AS login, count(*) AS calls,
       count(*) FILTER (WHERE action_name IN ('INSERT', 'UPDATE', 'DELETE', 'EXECUTE')) AS writes,
       min(called_at) AS first_call, max(called_at) AS last_call, count(DISTINCT object_name) AS distinct_objects
FROM (SELECT DISTINCT * FROM procedure_calls) GROUP BY 1
