-- Pending requests without an exam waiting 180 days or more on 2025-07-01.
WITH req AS (
    SELECT DISTINCT *, upper(trim(course_code)) AS code,
           CASE lower(trim(request_status))
               WHEN 'pending' THEN 'Pending' WHEN 'completed' THEN 'Completed'
               WHEN 'failed' THEN 'Failed' WHEN 'expired' THEN 'Expired'
               ELSE trim(request_status) END AS status
    FROM training_requests
)
SELECT training_request_id, business_employee_id, code AS course_code, enrollment_date,
       CAST(datediff('day', enrollment_date, DATE '2025-07-01') AS INTEGER) AS days_pending
FROM req WHERE status = 'Pending' AND exam_date IS NULL
  AND enrollment_date <= DATE '2025-07-01' - INTERVAL 180 DAY
