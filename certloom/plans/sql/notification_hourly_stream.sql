-- Distinct notifications per hour window of sent_date and canonical type.
SELECT date_trunc('hour', sent_date) AS window_start,
       CASE lower(trim(notification_type)) WHEN 'expiry warning' THEN 'Expiry Warning'
            WHEN 'failed exam' THEN 'Failed Exam' WHEN 're-enroll' THEN 'Re-Enroll'
            WHEN 'enrollment confirmation' THEN 'Enrollment Confirmation' ELSE trim(notification_type) END
           AS notification_type,
       count(DISTINCT notification_id) AS notifications
FROM notification_log GROUP BY ALL
