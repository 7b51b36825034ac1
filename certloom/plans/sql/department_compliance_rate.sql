-- Share of required pairs of current staff that hold a valid completed certificate (2025-07-01).
WITH req AS (
    SELECT DISTINCT *, upper(trim(course_code)) AS code,
           CASE lower(trim(request_status))
               WHEN 'pending' THEN 'Pending' WHEN 'completed' THEN 'Completed'
               WHEN 'failed' THEN 'Failed' WHEN 'expired' THEN 'Expired'
               ELSE trim(request_status) END AS status
    FROM training_requests
),
pairs AS (
    SELECT DISTINCT rq.department_id, h.business_entity_id AS emp, upper(trim(rq.course_code)) AS code
    FROM department_training_requirement rq
    JOIN department d ON d.department_id = rq.department_id
    JOIN training_course c ON upper(trim(c.course_code)) = upper(trim(rq.course_code))
    JOIN employee_department_history h ON h.department_id = rq.department_id AND h.end_date IS NULL
    JOIN employee e ON e.business_entity_id = h.business_entity_id AND e.current_flag
    JOIN person p ON p.business_entity_id = h.business_entity_id
    WHERE rq.is_required
),
ok AS (
    SELECT DISTINCT business_employee_id AS emp, code FROM req
    WHERE status = 'Completed' AND (certification_expiry_date IS NULL OR certification_expiry_date >= DATE '2025-07-01')
)
SELECT p.department_id, count(*) AS required_pairs, count(ok.emp) AS compliant_pairs,
       count(ok.emp) / count(*) AS compliance_rate
FROM pairs p LEFT JOIN ok ON ok.emp = p.emp AND ok.code = p.code
GROUP BY p.department_id
