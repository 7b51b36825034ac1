-- One expiry warning per queue item awaiting review.
WITH q AS (
    SELECT DISTINCT * FROM expired_certification_queue WHERE lower(trim(queue_status)) = 'pending review'
)
SELECT queue_id,
       (SELECT max(notification_id) FROM notification_log)
       + row_number() OVER (ORDER BY days_overdue DESC, queue_id) AS notification_id,
       business_employee_id, 'Expiry Warning' AS notification_type,
       'Certification for ' || upper(trim(course_code)) || ' expired on ' || strftime(expiry_date, '%Y-%m-%d')
       || ' (' || CAST(days_overdue AS VARCHAR) || ' days overdue). QueueID=' || CAST(queue_id AS VARCHAR)
           AS message_text,
       TIMESTAMP '2025-07-01 00:00:00' AS sent_date
FROM q
