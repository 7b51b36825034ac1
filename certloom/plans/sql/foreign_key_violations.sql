-- References to missing rows, per foreign key and missing value.
WITH refs AS (
    SELECT 'training_requests' AS table_name, 'course_code' AS rule_name, upper(trim(course_code)) AS key_value,
           upper(trim(course_code)) NOT IN (SELECT upper(trim(course_code)) FROM training_course) AS missing
    FROM training_requests
    UNION ALL SELECT 'training_requests', 'business_employee_id', CAST(business_employee_id AS VARCHAR),
           business_employee_id NOT IN (SELECT business_entity_id FROM employee)
    FROM training_requests WHERE business_employee_id IS NOT NULL
    UNION ALL SELECT 'training_requests', 'department_id', CAST(department_id AS VARCHAR),
           department_id NOT IN (SELECT department_id FROM department)
    FROM training_requests WHERE department_id IS NOT NULL
    UNION ALL SELECT 'department_training_requirement', 'department_id', CAST(department_id AS VARCHAR),
           department_id NOT IN (SELECT department_id FROM department)
    FROM department_training_requirement
    UNION ALL SELECT 'department_training_requirement', 'course_code', upper(trim(course_code)),
           upper(trim(course_code)) NOT IN (SELECT upper(trim(course_code)) FROM training_course)
    FROM department_training_requirement
    UNION ALL SELECT 'expired_certification_queue', 'training_request_id', CAST(training_request_id AS VARCHAR),
           training_request_id NOT IN (SELECT training_request_id FROM training_requests)
    FROM expired_certification_queue
    UNION ALL SELECT 'expired_certification_queue', 'business_employee_id', CAST(business_employee_id AS VARCHAR),
           business_employee_id NOT IN (SELECT business_entity_id FROM employee)
    FROM expired_certification_queue
    UNION ALL SELECT 'expired_certification_queue', 'course_code', upper(trim(course_code)),
           upper(trim(course_code)) NOT IN (SELECT upper(trim(course_code)) FROM training_course)
    FROM expired_certification_queue
    UNION ALL SELECT 'notification_log', 'business_employee_id', CAST(business_employee_id AS VARCHAR),
           business_employee_id NOT IN (SELECT business_entity_id FROM employee)
    FROM notification_log
)
SELECT table_name, rule_name, key_value, count(*) AS row_count
FROM refs WHERE missing AND key_value IS NOT NULL GROUP BY ALL
