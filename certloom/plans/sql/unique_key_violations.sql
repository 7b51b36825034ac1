-- Key values held by more than one row, copies included.
WITH keys AS (
    SELECT 'training_course' AS table_name, 'primary_key' AS rule_name, upper(trim(course_code)) AS key_value
    FROM training_course
    UNION ALL SELECT 'training_requests', 'primary_key', CAST(training_request_id AS VARCHAR) FROM training_requests
    UNION ALL SELECT 'department_training_requirement', 'primary_key', CAST(requirement_id AS VARCHAR)
    FROM department_training_requirement
    UNION ALL SELECT 'department_training_requirement', 'unique_department_course',
           CAST(department_id AS VARCHAR) || '|' || upper(trim(course_code)) FROM department_training_requirement
    UNION ALL SELECT 'expired_certification_queue', 'primary_key', CAST(queue_id AS VARCHAR)
    FROM expired_certification_queue
    UNION ALL SELECT 'expired_certification_queue', 'unique_request', CAST(training_request_id AS VARCHAR)
    FROM expired_certification_queue
    UNION ALL SELECT 'notification_log', 'primary_key', CAST(notification_id AS VARCHAR) FROM notification_log
)
SELECT table_name, rule_name, key_value, count(*) AS row_count
FROM keys GROUP BY ALL HAVING count(*) > 1
