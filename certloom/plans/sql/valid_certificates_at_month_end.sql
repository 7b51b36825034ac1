-- Certificates valid on each month end 2019-01 to 2025-06, per stored department.
WITH req AS (
    SELECT DISTINCT *, upper(trim(course_code)) AS code,
           CASE lower(trim(request_status))
               WHEN 'pending' THEN 'Pending' WHEN 'completed' THEN 'Completed'
               WHEN 'failed' THEN 'Failed' WHEN 'expired' THEN 'Expired'
               ELSE trim(request_status) END AS status
    FROM training_requests
),
ends AS (
    SELECT CAST(last_day(m) AS DATE) AS month_end
    FROM generate_series(DATE '2019-01-01', DATE '2025-06-01', INTERVAL 1 MONTH) g(m)
),
certs AS (
    SELECT * FROM req WHERE status IN ('Completed', 'Expired') AND department_id IS NOT NULL
      AND exam_date IS NOT NULL AND certification_expiry_date IS NOT NULL
)
SELECT e.month_end, c.department_id, count(*) AS valid_count, count(DISTINCT c.business_employee_id) AS learners
FROM ends e JOIN certs c ON c.exam_date <= e.month_end AND c.certification_expiry_date >= e.month_end
GROUP BY ALL
