-- Pairs with two or more failed requests.
WITH req AS (
    SELECT DISTINCT *, upper(trim(course_code)) AS code,
           CASE lower(trim(request_status))
               WHEN 'pending' THEN 'Pending' WHEN 'completed' THEN 'Completed'
               WHEN 'failed' THEN 'Failed' WHEN 'expired' THEN 'Expired'
               ELSE trim(request_status) END AS status
    FROM training_requests
)
SELECT business_employee_id, code AS course_code, count(*) FILTER (WHERE status = 'Failed') AS failed_count,
       min(enrollment_date) FILTER (WHERE status = 'Failed') AS first_failed_enrollment,
       max(enrollment_date) FILTER (WHERE status = 'Failed') AS last_failed_enrollment,
       bool_or(status IN ('Pending', 'Completed')) AS has_active
FROM req GROUP BY ALL HAVING count(*) FILTER (WHERE status = 'Failed') >= 2
