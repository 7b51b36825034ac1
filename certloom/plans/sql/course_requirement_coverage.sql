-- Per required department course: current staff, staff with an active request, compliant staff.
WITH req AS (
    SELECT DISTINCT *, upper(trim(course_code)) AS code,
           CASE lower(trim(request_status))
               WHEN 'pending' THEN 'Pending' WHEN 'completed' THEN 'Completed'
               WHEN 'failed' THEN 'Failed' WHEN 'expired' THEN 'Expired'
               ELSE trim(request_status) END AS status
    FROM training_requests
),
staff AS (
    SELECT DISTINCT h.department_id, h.business_entity_id AS emp
    FROM employee_department_history h
    JOIN employee e ON e.business_entity_id = h.business_entity_id AND e.current_flag
    WHERE h.end_date IS NULL
),
flags AS (
    SELECT business_employee_id AS emp, code,
           bool_or(status IN ('Pending', 'Completed')) AS active,
           bool_or(status = 'Completed' AND (certification_expiry_date IS NULL
                   OR certification_expiry_date >= DATE '2025-07-01')) AS compliant
    FROM req GROUP BY ALL
)
SELECT rq.department_id, upper(trim(rq.course_code)) AS course_code,
       count(s.emp) AS staff,
       count(s.emp) FILTER (WHERE f.active) AS active,
       count(s.emp) FILTER (WHERE f.compliant) AS compliant
FROM department_training_requirement rq
LEFT JOIN staff s ON s.department_id = rq.department_id
LEFT JOIN flags f ON f.emp = s.emp AND f.code = upper(trim(rq.course_code))
WHERE rq.is_required
GROUP BY rq.requirement_id, rq.department_id, rq.course_code
