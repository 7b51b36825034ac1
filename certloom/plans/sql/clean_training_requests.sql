-- One clean row per request id.
WITH req AS (
    SELECT DISTINCT *, upper(trim(course_code)) AS code,
           CASE lower(trim(request_status))
               WHEN 'pending' THEN 'Pending' WHEN 'completed' THEN 'Completed'
               WHEN 'failed' THEN 'Failed' WHEN 'expired' THEN 'Expired'
               ELSE trim(request_status) END AS status
    FROM training_requests
)
SELECT training_request_id, business_employee_id, code AS course_code, enrollment_date, exam_date, score,
       certification_expiry_date, status AS request_status,
       status IN ('Pending', 'Completed', 'Failed', 'Expired') AS status_valid, department_id, created_date
FROM req
