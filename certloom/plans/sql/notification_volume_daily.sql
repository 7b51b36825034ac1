-- Notifications and employees per sent day and type.
SELECT CAST(sent_date AS DATE) AS sent_day, CASE lower(trim(notification_type)) WHEN 'expiry warning' THEN 'Expiry Warning'
                WHEN 'failed exam' THEN 'Failed Exam' WHEN 're-enroll' THEN 'Re-Enroll'
                WHEN 'enrollment confirmation' THEN 'Enrollment Confirmation' ELSE trim(notification_type) END AS notification_type,
       count(*) AS notifications, count(DISTINCT business_employee_id) AS employees
FROM (SELECT DISTINCT * FROM notification_log) GROUP BY ALL
