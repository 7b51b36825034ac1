-- Employee and course pairs with two or more active requests.
WITH req AS (
    SELECT DISTINCT *, upper(trim(course_code)) AS code,
           CASE lower(trim(request_status))
               WHEN 'pending' THEN 'Pending' WHEN 'completed' THEN 'Completed'
               WHEN 'failed' THEN 'Failed' WHEN 'expired' THEN 'Expired'
               ELSE trim(request_status) END AS status
    FROM training_requests
)
SELECT business_employee_id, code AS course_code, count(*) AS active_count,
       min(training_request_id) AS smallest_request_id
FROM req WHERE status IN ('Pending', 'Completed')
GROUP BY ALL HAVING count(*) > 1
