-- Records that break a rule when the extract is loaded in order of its ids, with the first rule each one breaks.
WITH course AS (SELECT DISTINCT upper(trim(course_code)) AS code FROM training_course),
requests AS (
    SELECT DISTINCT *, upper(trim(course_code)) AS code, lower(trim(request_status)) AS status FROM training_requests
),
judged_requests AS (
    SELECT *, status IN ('pending', 'completed') AS active,
           CASE WHEN code NOT IN (SELECT code FROM course) THEN 'course_unknown'
                WHEN business_employee_id NOT IN (SELECT business_entity_id FROM employee) THEN 'employee_unknown'
                WHEN department_id NOT IN (SELECT department_id FROM department) THEN 'department_unknown'
                WHEN score NOT BETWEEN 0 AND 100 THEN 'score_range'
                WHEN status NOT IN ('pending', 'completed', 'failed', 'expired') THEN 'status_value'
                WHEN exam_date < enrollment_date THEN 'exam_order'
                WHEN certification_expiry_date < exam_date THEN 'expiry_order' END AS broken
    FROM requests
),
checked_requests AS (
    SELECT r.training_request_id,
           CASE WHEN broken IS NOT NULL THEN broken
                WHEN active AND EXISTS (
                    SELECT 1 FROM judged_requests o
                    WHERE o.active AND o.broken IS NULL AND o.business_employee_id = r.business_employee_id
                      AND o.code = r.code AND o.training_request_id < r.training_request_id
                ) THEN 'active_duplicate' END AS rule
    FROM judged_requests r
),
loaded AS (SELECT training_request_id FROM checked_requests WHERE rule IS NULL AND training_request_id IS NOT NULL),
judged_items AS (
    SELECT q.queue_id, q.training_request_id,
           CASE WHEN training_request_id NOT IN (SELECT training_request_id FROM loaded) THEN 'request_unknown'
                WHEN business_employee_id NOT IN (SELECT business_entity_id FROM employee) THEN 'employee_unknown'
                WHEN upper(trim(course_code)) NOT IN (SELECT code FROM course) THEN 'course_unknown'
                WHEN lower(trim(queue_status)) NOT IN ('pending review', 'notified', 'resolved') THEN 'status_value' END AS broken
    FROM (SELECT DISTINCT * FROM expired_certification_queue) q
),
checked_items AS (
    SELECT i.queue_id,
           CASE WHEN broken IS NOT NULL THEN broken
                WHEN EXISTS (
                    SELECT 1 FROM judged_items o
                    WHERE o.broken IS NULL AND o.training_request_id = i.training_request_id AND o.queue_id < i.queue_id
                ) THEN 'request_duplicate' END AS rule
    FROM judged_items i
),
checked_reviews AS (
    SELECT review_id,
           CASE WHEN training_request_id NOT IN (SELECT training_request_id FROM loaded) THEN 'request_unknown'
                WHEN lower(trim(review_decision)) NOT IN ('re-enroll', 'waived', 'terminated') THEN 'decision_value'
                WHEN trim(reviewed_by) = '' THEN 'reviewer_blank'
                WHEN length(rtrim(reviewed_by)) > 100 THEN 'reviewer_length'
                WHEN length(rtrim(review_notes)) > 500 THEN 'notes_length' END AS rule
    FROM (SELECT DISTINCT * FROM certification_release_review)
),
checked_notes AS (
    SELECT notification_id,
           CASE WHEN business_employee_id NOT IN (SELECT business_entity_id FROM employee) THEN 'employee_unknown'
                WHEN lower(trim(notification_type)) NOT IN ('expiry warning', 'failed exam', 're-enroll', 'enrollment confirmation')
                    THEN 'type_value'
                WHEN trim(message_text) = '' THEN 'message_blank'
                WHEN length(rtrim(message_text)) > 500 THEN 'message_length' END AS rule
    FROM (SELECT DISTINCT * FROM notification_log)
),
checked_log AS (
    SELECT error_log_id,
           CASE WHEN lower(trim(log_category)) NOT IN ('error', 'audit', 'warning') THEN 'category_value'
                WHEN length(rtrim(error_message)) > 4000 THEN 'message_length'
                WHEN length(rtrim(error_procedure)) > 200 THEN 'procedure_length' END AS rule
    FROM (SELECT DISTINCT * FROM error_log)
)
SELECT 'training_requests' AS table_name, training_request_id AS record_id, rule FROM checked_requests WHERE rule IS NOT NULL
UNION ALL SELECT 'expired_certification_queue', queue_id, rule FROM checked_items WHERE rule IS NOT NULL
UNION ALL SELECT 'certification_release_review', review_id, rule FROM checked_reviews WHERE rule IS NOT NULL
UNION ALL SELECT 'notification_log', notification_id, rule FROM checked_notes WHERE rule IS NOT NULL
UNION ALL SELECT 'error_log', error_log_id, rule FROM checked_log WHERE rule IS NOT NULL
