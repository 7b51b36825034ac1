-- Enrollment calls with their first failing rule; accepted calls get new request ids.
WITH req AS (
    SELECT DISTINCT *, upper(trim(course_code)) AS code,
           CASE lower(trim(request_status))
               WHEN 'pending' THEN 'Pending' WHEN 'completed' THEN 'Completed'
               WHEN 'failed' THEN 'Failed' WHEN 'expired' THEN 'Expired'
               ELSE trim(request_status) END AS status
    FROM training_requests
),
calls AS (
    SELECT DISTINCT call_id, called_at, business_employee_id, course_code, department_id,
           coalesce(enrollment_date, DATE '2025-07-01') AS enrollment_date, upper(trim(course_code)) AS code
    FROM procedure_calls WHERE object_name = 'enroll_employee' AND action_name = 'EXECUTE'
),
j AS (
    SELECT c.*,
           CASE WHEN c.business_employee_id IS NULL OR c.course_code IS NULL THEN 51001
                WHEN NOT coalesce((SELECT any_value(e.current_flag) FROM employee e
                                   WHERE e.business_entity_id = c.business_employee_id), false) THEN 51002
                WHEN c.code NOT IN (SELECT upper(trim(course_code)) FROM training_course) THEN 51003
                WHEN c.enrollment_date > DATE '2025-07-01' THEN 51004
                WHEN EXISTS (SELECT 1 FROM req r WHERE r.business_employee_id = c.business_employee_id
                             AND r.code = c.code AND r.status IN ('Pending', 'Completed')) THEN 51005 END AS e1,
           (c.department_id IS NULL OR c.department_id IN (SELECT department_id FROM department)) AS dept_ok
    FROM calls c
),
w AS (SELECT business_employee_id, code, min(call_id) AS winner FROM j WHERE e1 IS NULL AND dept_ok GROUP BY ALL),
v AS (
    SELECT j.*, CAST(CASE WHEN e1 IS NOT NULL THEN e1
                          WHEN w.winner IS NOT NULL AND j.call_id > w.winner THEN 51005
                          WHEN NOT dept_ok THEN 547 END AS INTEGER) AS error_number
    FROM j LEFT JOIN w ON w.business_employee_id = j.business_employee_id AND w.code = j.code
),
home AS (
    SELECT business_entity_id, department_id FROM (
        SELECT *, row_number() OVER (PARTITION BY business_entity_id ORDER BY start_date DESC, department_id) AS rn
        FROM employee_department_history WHERE end_date IS NULL) WHERE rn = 1
)
SELECT v.call_id, v.error_number,
       CASE WHEN v.error_number IS NULL THEN
            (SELECT max(training_request_id) FROM training_requests)
            + row_number() OVER (PARTITION BY v.error_number IS NULL ORDER BY v.call_id) END AS training_request_id,
       v.code AS course_code, v.enrollment_date, coalesce(v.department_id, h.department_id) AS department_id
FROM v LEFT JOIN home h ON h.business_entity_id = v.business_employee_id
