-- Per employee, the courses whose completed certificate expires within 30 days of 2025-07-01.
WITH req AS (
    SELECT DISTINCT *, upper(trim(course_code)) AS code,
           CASE lower(trim(request_status))
               WHEN 'pending' THEN 'Pending' WHEN 'completed' THEN 'Completed'
               WHEN 'failed' THEN 'Failed' WHEN 'expired' THEN 'Expired'
               ELSE trim(request_status) END AS status
    FROM training_requests
)
SELECT business_employee_id, list_sort(list_distinct(list(code))) AS course_codes,
       min(certification_expiry_date) AS earliest_expiry
FROM req WHERE status = 'Completed'
  AND certification_expiry_date BETWEEN DATE '2025-07-01' AND DATE '2025-07-31'
GROUP BY 1
