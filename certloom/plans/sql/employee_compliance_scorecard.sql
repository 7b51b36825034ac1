-- Per current employee: required courses and how many are compliant, in progress or open.
WITH req AS (
    SELECT DISTINCT *, upper(trim(course_code)) AS code,
           CASE lower(trim(request_status))
               WHEN 'pending' THEN 'Pending' WHEN 'completed' THEN 'Completed'
               WHEN 'failed' THEN 'Failed' WHEN 'expired' THEN 'Expired'
               ELSE trim(request_status) END AS status
    FROM training_requests
),
pairs AS (
    SELECT DISTINCT h.business_entity_id AS emp, upper(trim(rq.course_code)) AS code
    FROM employee_department_history h
    JOIN employee e ON e.business_entity_id = h.business_entity_id AND e.current_flag
    JOIN department_training_requirement rq ON rq.department_id = h.department_id AND rq.is_required
    WHERE h.end_date IS NULL
),
flags AS (
    SELECT business_employee_id AS emp, code,
           bool_or(status = 'Completed' AND (certification_expiry_date IS NULL
                   OR certification_expiry_date >= DATE '2025-07-01')) AS compliant,
           bool_or(status = 'Pending') AS pending
    FROM req GROUP BY ALL
),
j AS (
    SELECT p.emp, coalesce(f.compliant, false) AS compliant, coalesce(f.pending, false) AS pending
    FROM pairs p LEFT JOIN flags f ON f.emp = p.emp AND f.code = p.code
)
SELECT emp AS business_entity_id, count(*) AS required_courses,
       count(*) FILTER (WHERE compliant) AS compliant_courses,
       count(*) FILTER (WHERE NOT compliant AND pending) AS in_progress_courses,
       count(*) FILTER (WHERE NOT compliant AND NOT pending) AS open_courses
FROM j GROUP BY emp
