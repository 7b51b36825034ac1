-- First broken write-time rule of every request (as of 2025-07-01).
WITH req AS (
    SELECT DISTINCT *, upper(trim(course_code)) AS code,
           CASE lower(trim(request_status))
               WHEN 'pending' THEN 'Pending' WHEN 'completed' THEN 'Completed'
               WHEN 'failed' THEN 'Failed' WHEN 'expired' THEN 'Expired'
               ELSE trim(request_status) END AS status
    FROM training_requests
),
dup AS (
    SELECT business_employee_id, code FROM req WHERE status IN ('Pending', 'Completed')
    GROUP BY ALL HAVING count(*) > 1
),
judged AS (
    SELECT r.training_request_id,
           CASE WHEN r.enrollment_date > DATE '2025-07-01' THEN 50001
                WHEN r.exam_date IS NOT NULL AND r.exam_date < r.enrollment_date THEN 50002
                WHEN r.score IS NOT NULL AND (r.score < 0 OR r.score > 100) THEN 50003
                WHEN r.status IN ('Pending', 'Completed') AND d.code IS NOT NULL THEN 50004 END AS error_number
    FROM req r LEFT JOIN dup d ON d.business_employee_id = r.business_employee_id AND d.code = r.code
)
SELECT training_request_id, CAST(error_number AS INTEGER) AS error_number FROM judged
WHERE error_number IS NOT NULL
