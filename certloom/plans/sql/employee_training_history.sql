-- Requests of known courses, employees and persons, with names and department name.
WITH req AS (
    SELECT DISTINCT *, upper(trim(course_code)) AS code,
           CASE lower(trim(request_status))
               WHEN 'pending' THEN 'Pending' WHEN 'completed' THEN 'Completed'
               WHEN 'failed' THEN 'Failed' WHEN 'expired' THEN 'Expired'
               ELSE trim(request_status) END AS status
    FROM training_requests
)
SELECT r.training_request_id, r.business_employee_id, p.first_name, p.last_name,
       c.course_code, c.course_name, r.enrollment_date, r.exam_date, r.score,
       CASE WHEN r.score IS NULL THEN 'Not Graded' WHEN r.score >= 70 THEN 'Pass'
            WHEN r.score >= 50 THEN 'Conditional' ELSE 'Fail' END AS score_class,
       r.certification_expiry_date, r.request_status, r.department_id, d.name AS department_name
FROM req r
JOIN training_course c ON upper(trim(c.course_code)) = r.code
JOIN employee e ON e.business_entity_id = r.business_employee_id
JOIN person p ON p.business_entity_id = r.business_employee_id
LEFT JOIN department d ON d.department_id = r.department_id
