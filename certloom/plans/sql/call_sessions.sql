-- Sessions of each login split by more than 30 minutes without a call.
WITH c AS (SELECT DISTINCT call_id, lower(login) AS login, called_at, object_name FROM procedure_calls),
flagged AS (
    SELECT *, CASE WHEN lag(called_at) OVER w IS NULL
                     OR called_at > lag(called_at) OVER w + INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new_session
    FROM c WINDOW w AS (PARTITION BY login ORDER BY called_at, call_id)
),
numbered AS (
    SELECT *, sum(new_session) OVER (PARTITION BY login ORDER BY called_at, call_id
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
    FROM flagged
)
SELECT login, min(called_at) AS session_start, max(called_at) AS session_end, count(*) AS calls,
       count(DISTINCT object_name) AS objects
FROM numbered GROUP BY login, session
