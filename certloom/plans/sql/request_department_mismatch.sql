-- Requests whose stored department differs from the history row in effect at enrollment.
WITH req AS (
    SELECT DISTINCT *, upper(trim(course_code)) AS code,
           CASE lower(trim(request_status))
               WHEN 'pending' THEN 'Pending' WHEN 'completed' THEN 'Completed'
               WHEN 'failed' THEN 'Failed' WHEN 'expired' THEN 'Expired'
               ELSE trim(request_status) END AS status
    FROM training_requests
),
eff AS (
    SELECT r.training_request_id, h.department_id,
           row_number() OVER (PARTITION BY r.training_request_id ORDER BY h.start_date DESC, h.department_id) AS rn
    FROM req r JOIN employee_department_history h ON h.business_entity_id = r.business_employee_id
     AND h.start_date <= r.enrollment_date AND (h.end_date IS NULL OR h.end_date >= r.enrollment_date)
    WHERE r.department_id IS NOT NULL
)
SELECT r.training_request_id, r.business_employee_id, r.enrollment_date, r.department_id AS stored_department_id,
       e.department_id AS history_department_id
FROM req r LEFT JOIN eff e ON e.training_request_id = r.training_request_id AND e.rn = 1
WHERE r.department_id IS NOT NULL AND (e.department_id IS NULL OR e.department_id <> r.department_id)
