-- Attempt number of every request within its employee and course.
WITH req AS (
    SELECT DISTINCT *, upper(trim(course_code)) AS code,
           CASE lower(trim(request_status))
               WHEN 'pending' THEN 'Pending' WHEN 'completed' THEN 'Completed'
               WHEN 'failed' THEN 'Failed' WHEN 'expired' THEN 'Expired'
               ELSE trim(request_status) END AS status
    FROM training_requests
)
SELECT training_request_id, business_employee_id, code AS course_code,
       CAST(row_number() OVER (PARTITION BY business_employee_id, code
                               ORDER BY enrollment_date, training_request_id) AS INTEGER) AS attempt_number,
       CAST(count(*) OVER (PARTITION BY business_employee_id, code) AS INTEGER) AS attempts_total
FROM req
