-- Completed certificates per stored department: lapsed, and due within 0-30, 31-60, 61-90 days of 2025-07-01.
WITH req AS (
    SELECT DISTINCT training_request_id, business_employee_id, department_id, certification_expiry_date,
           lower(trim(request_status)) AS st
    FROM training_requests
),
c AS (
    SELECT *, datediff('day', DATE '2025-07-01', certification_expiry_date) AS days FROM req
    WHERE st = 'completed' AND certification_expiry_date IS NOT NULL AND department_id IS NOT NULL
)
SELECT c.department_id, d.name AS department_name,
       count(*) FILTER (WHERE days < 0) AS lapsed,
       count(*) FILTER (WHERE days BETWEEN 0 AND 30) AS due_0_30,
       count(*) FILTER (WHERE days BETWEEN 31 AND 60) AS due_31_60,
       count(*) FILTER (WHERE days BETWEEN 61 AND 90) AS due_61_90,
       count(DISTINCT business_employee_id) FILTER (WHERE days BETWEEN 0 AND 90) AS employees_due_90
FROM c JOIN department d ON d.department_id = c.department_id
GROUP BY ALL
