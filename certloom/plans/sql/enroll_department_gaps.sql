-- New requests and confirmations for every required course without an active request, as of 2025-07-01.
WITH opened AS (
    SELECT h.* FROM employee_department_history h JOIN employee e USING (business_entity_id)
    WHERE h.end_date IS NULL AND e.current_flag
),
pairs AS (
    SELECT DISTINCT o.business_entity_id AS employee, upper(trim(r.course_code)) AS code
    FROM opened o JOIN department USING (department_id) JOIN department_training_requirement r USING (department_id)
    WHERE r.is_required AND upper(trim(r.course_code)) IN (SELECT upper(trim(course_code)) FROM training_course)
    EXCEPT
    SELECT business_employee_id, upper(trim(course_code)) FROM training_requests
    WHERE lower(trim(request_status)) IN ('pending', 'completed')
),
home AS (
    SELECT business_entity_id AS employee, department_id FROM opened
    QUALIFY row_number() OVER (PARTITION BY business_entity_id ORDER BY start_date DESC, department_id) = 1
),
numbered AS (SELECT *, row_number() OVER (ORDER BY employee, code) AS n FROM pairs),
ided AS (
    SELECT *, n + (SELECT max(training_request_id) FROM training_requests) AS request_id,
           n + (SELECT max(notification_id) FROM notification_log) AS note_id
    FROM numbered
)
SELECT request_id AS training_request_id, employee AS business_employee_id, code AS course_code, DATE '2025-07-01' AS enrollment_date,
       department_id, note_id AS notification_id,
       'Enrolled in course ' || code || ' on 2025-07-01. RequestID=' || request_id AS message_text
FROM ided JOIN home USING (employee)
