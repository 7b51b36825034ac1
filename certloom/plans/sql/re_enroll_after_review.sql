-- New enrollments for employees whose latest review of a course decided Re-Enroll and who did not enroll since.
WITH req AS (
    SELECT DISTINCT training_request_id, business_employee_id, upper(trim(course_code)) AS code, enrollment_date,
           lower(trim(request_status)) IN ('pending', 'completed') AS active
    FROM training_requests
),
latest AS (
    SELECT r.business_employee_id, r.code, max(v.review_id) AS review_id
    FROM certification_release_review v JOIN req r USING (training_request_id)
    GROUP BY ALL
),
due AS (
    SELECT l.*
    FROM latest l JOIN certification_release_review v USING (review_id)
    WHERE lower(trim(v.review_decision)) = 're-enroll'
      AND l.business_employee_id IN (SELECT business_entity_id FROM employee WHERE current_flag)
      AND l.code IN (SELECT upper(trim(course_code)) FROM training_course)
      AND NOT EXISTS (SELECT 1 FROM req r WHERE r.business_employee_id = l.business_employee_id AND r.code = l.code
                      AND (r.active OR r.enrollment_date >= CAST(v.review_date AS DATE)))
),
home AS (
    SELECT business_entity_id, department_id,
           row_number() OVER (PARTITION BY business_entity_id ORDER BY start_date DESC, department_id) AS place
    FROM employee_department_history WHERE end_date IS NULL
)
SELECT (SELECT max(training_request_id) FROM training_requests)
           + row_number() OVER (ORDER BY d.business_employee_id, d.code) AS training_request_id,
       d.business_employee_id, d.code AS course_code, DATE '2025-07-01' AS enrollment_date, h.department_id, d.review_id
FROM due d LEFT JOIN home h ON h.business_entity_id = d.business_employee_id AND h.place = 1
