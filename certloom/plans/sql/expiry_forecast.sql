-- Completed certificates expiring per month and course, 2025-07 to 2026-06.
WITH req AS (
    SELECT DISTINCT *, upper(trim(course_code)) AS code,
           CASE lower(trim(request_status))
               WHEN 'pending' THEN 'Pending' WHEN 'completed' THEN 'Completed'
               WHEN 'failed' THEN 'Failed' WHEN 'expired' THEN 'Expired'
               ELSE trim(request_status) END AS status
    FROM training_requests
)
SELECT CAST(date_trunc('month', certification_expiry_date) AS DATE) AS month, code AS course_code,
       count(*) AS expiring_count, count(DISTINCT business_employee_id) AS learners
FROM req WHERE status = 'Completed'
  AND certification_expiry_date BETWEEN DATE '2025-07-01' AND DATE '2026-06-30'
GROUP BY ALL
