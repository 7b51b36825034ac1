-- The ten logins with the most calls (exact counts).
SELECT lower(login) AS login, count(*) AS calls_estimate
FROM (SELECT DISTINCT * FROM procedure_calls) GROUP BY 1
ORDER BY calls_estimate DESC, login LIMIT 10
