-- Requests needing an exam or a renewal as of 2025-07-01.
WITH req AS (
    SELECT DISTINCT *, upper(trim(course_code)) AS code,
           CASE lower(trim(request_status))
               WHEN 'pending' THEN 'Pending' WHEN 'completed' THEN 'Completed'
               WHEN 'failed' THEN 'Failed' WHEN 'expired' THEN 'Expired'
               ELSE trim(request_status) END AS status
    FROM training_requests
)
SELECT r.training_request_id, r.business_employee_id, p.first_name, p.last_name,
       c.course_code, c.course_name, r.enrollment_date, r.exam_date, r.certification_expiry_date,
       r.request_status, r.department_id, d.name AS department_name,
       CASE WHEN r.status = 'Pending' THEN 'Awaiting Exam'
            WHEN r.status = 'Expired' THEN 'Renewal Required'
            WHEN r.certification_expiry_date <= DATE '2025-07-31' THEN 'Expiring Within 30 Days'
            ELSE 'Review Needed' END AS action_needed
FROM req r
JOIN training_course c ON upper(trim(c.course_code)) = r.code
JOIN person p ON p.business_entity_id = r.business_employee_id
LEFT JOIN department d ON d.department_id = r.department_id
WHERE r.status IN ('Pending', 'Expired')
   OR (r.status = 'Completed' AND r.certification_expiry_date IS NOT NULL
       AND r.certification_expiry_date <= DATE '2025-07-31')
