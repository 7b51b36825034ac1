-- Repeated notifications collapsed per employee, type and exact message.
SELECT business_employee_id, CASE lower(trim(notification_type)) WHEN 'expiry warning' THEN 'Expiry Warning'
                WHEN 'failed exam' THEN 'Failed Exam' WHEN 're-enroll' THEN 'Re-Enroll'
                WHEN 'enrollment confirmation' THEN 'Enrollment Confirmation' ELSE trim(notification_type) END AS notification_type, message_text,
       count(*) AS times_sent, min(sent_date) AS first_sent, max(sent_date) AS last_sent,
       max(notification_id) AS last_notification_id
FROM (SELECT DISTINCT * FROM notification_log) GROUP BY ALL
