-- Per department: requests by status under the stored department, the mean
-- score truncated to six decimals, and certificates valid on 2025-07-01.
WITH req AS (
    SELECT DISTINCT * FROM training_requests
),
r AS (
    SELECT department_id, score, certification_expiry_date,
           CASE lower(trim(request_status))
               WHEN 'pending' THEN 'Pending' WHEN 'completed' THEN 'Completed'
               WHEN 'failed' THEN 'Failed' WHEN 'expired' THEN 'Expired'
               ELSE trim(request_status) END AS status
    FROM req WHERE department_id IS NOT NULL
),
agg AS (
    SELECT department_id,
           count(*) AS total_enrollments,
           count(*) FILTER (WHERE status = 'Pending') AS pending_count,
           count(*) FILTER (WHERE status = 'Completed') AS completed_count,
           count(*) FILTER (WHERE status = 'Failed') AS failed_count,
           count(*) FILTER (WHERE status = 'Expired') AS expired_count,
           CAST(sum(CAST(round(score * 100) AS BIGINT)) AS BIGINT) AS cents,
           count(score) AS scored,
           count(*) FILTER (WHERE status = 'Completed' AND certification_expiry_date >= DATE '2025-07-01')
               AS currently_valid_certs
    FROM r GROUP BY department_id
)
SELECT d.department_id, d.name AS department_name,
       coalesce(a.total_enrollments, 0) AS total_enrollments,
       coalesce(a.pending_count, 0) AS pending_count,
       coalesce(a.completed_count, 0) AS completed_count,
       coalesce(a.failed_count, 0) AS failed_count,
       coalesce(a.expired_count, 0) AS expired_count,
       CASE WHEN a.scored > 0
            THEN CAST(CAST((a.cents * 10000) // a.scored AS DOUBLE) / 1000000 AS DECIMAL(38, 6)) END
           AS average_score,
       coalesce(a.currently_valid_certs, 0) AS currently_valid_certs
FROM department d LEFT JOIN agg a ON a.department_id = d.department_id
ORDER BY department_name, d.department_id
