-- Merged certificate coverage spans per employee and course.
WITH req AS (
    SELECT DISTINCT *, upper(trim(course_code)) AS code,
           CASE lower(trim(request_status))
               WHEN 'pending' THEN 'Pending' WHEN 'completed' THEN 'Completed'
               WHEN 'failed' THEN 'Failed' WHEN 'expired' THEN 'Expired'
               ELSE trim(request_status) END AS status
    FROM training_requests
),
certs AS (
    SELECT business_employee_id, code, exam_date AS s, certification_expiry_date AS e, training_request_id
    FROM req WHERE status IN ('Completed', 'Expired') AND exam_date IS NOT NULL
      AND certification_expiry_date IS NOT NULL AND certification_expiry_date >= exam_date
),
marked AS (
    SELECT *, max(e) OVER (PARTITION BY business_employee_id, code ORDER BY s, e, training_request_id
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
    FROM certs
),
numbered AS (
    SELECT *, sum(CASE WHEN prev_end IS NULL OR s > prev_end + INTERVAL 1 DAY THEN 1 ELSE 0 END)
              OVER (PARTITION BY business_employee_id, code ORDER BY s, e, training_request_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS span
    FROM marked
)
SELECT business_employee_id, code AS course_code, min(s) AS span_start, max(e) AS span_end, count(*) AS certificates
FROM numbered GROUP BY business_employee_id, code, span
