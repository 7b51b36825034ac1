-- Compliance flag of every request of a known course and person, as of 2025-07-01.
WITH req AS (
    SELECT DISTINCT *, upper(trim(course_code)) AS code,
           CASE lower(trim(request_status))
               WHEN 'pending' THEN 'Pending' WHEN 'completed' THEN 'Completed'
               WHEN 'failed' THEN 'Failed' WHEN 'expired' THEN 'Expired'
               ELSE trim(request_status) END AS status
    FROM training_requests
)
SELECT r.department_id, d.name AS department_name, c.course_code, c.course_name,
       r.training_request_id, r.business_employee_id, p.first_name, p.last_name,
       r.enrollment_date, r.exam_date, r.score, r.certification_expiry_date, r.request_status,
       CASE WHEN r.status = 'Completed' AND r.certification_expiry_date >= DATE '2025-07-01' THEN 'Compliant'
            WHEN r.status = 'Pending' THEN 'In Progress'
            WHEN r.status IN ('Expired', 'Failed') THEN 'Non-Compliant'
            ELSE 'Review' END AS compliance_flag
FROM req r
JOIN training_course c ON upper(trim(c.course_code)) = r.code
JOIN person p ON p.business_entity_id = r.business_employee_id
LEFT JOIN department d ON d.department_id = r.department_id
ORDER BY department_name, course_code, last_name, first_name
