-- Check-constraint and length violations per table, rule and key.
WITH findings AS (
    SELECT 'training_course' AS table_name, rule_name, CAST(course_code AS VARCHAR) AS key_value
    FROM training_course, LATERAL (VALUES
        (CASE WHEN validity_months <= 0 THEN 'validity_positive' END),
        (CASE WHEN length(trim(course_code)) = 0 THEN 'code_blank' END),
        (CASE WHEN length(trim(course_name)) = 0 THEN 'name_blank' END),
        (CASE WHEN length(rtrim(course_code)) > 10 THEN 'code_length' END),
        (CASE WHEN length(rtrim(course_name)) > 100 THEN 'name_length' END)) v(rule_name)
    UNION ALL
    SELECT 'training_requests', rule_name, CAST(training_request_id AS VARCHAR)
    FROM training_requests, LATERAL (VALUES
        (CASE WHEN score IS NOT NULL AND (score < 0 OR score > 100) THEN 'score_range' END),
        (CASE WHEN lower(trim(request_status)) NOT IN ('pending', 'completed', 'failed', 'expired')
              THEN 'status_value' END),
        (CASE WHEN exam_date < enrollment_date THEN 'exam_order' END),
        (CASE WHEN certification_expiry_date < exam_date THEN 'expiry_order' END),
        (CASE WHEN length(rtrim(course_code)) > 10 THEN 'code_length' END)) v(rule_name)
    UNION ALL
    SELECT 'expired_certification_queue', rule_name, CAST(queue_id AS VARCHAR)
    FROM expired_certification_queue, LATERAL (VALUES
        (CASE WHEN lower(trim(queue_status)) NOT IN ('pending review', 'notified', 'resolved')
              THEN 'status_value' END)) v(rule_name)
    UNION ALL
    SELECT 'notification_log', rule_name, CAST(notification_id AS VARCHAR)
    FROM notification_log, LATERAL (VALUES
        (CASE WHEN lower(trim(notification_type)) NOT IN
              ('expiry warning', 'failed exam', 're-enroll', 'enrollment confirmation') THEN 'type_value' END),
        (CASE WHEN length(trim(message_text)) = 0 THEN 'message_blank' END),
        (CASE WHEN length(rtrim(message_text)) > 500 THEN 'message_length' END)) v(rule_name)
)
SELECT table_name, rule_name, key_value, count(*) AS row_count
FROM findings WHERE rule_name IS NOT NULL
GROUP BY ALL
