-- The three highest notification ids of every employee.
SELECT business_employee_id, CAST(rn AS INTEGER) AS rank, notification_id, notification_type,
       message_text, sent_date
FROM (
    SELECT *, row_number() OVER (PARTITION BY business_employee_id ORDER BY notification_id DESC) AS rn
    FROM (SELECT DISTINCT * FROM notification_log)
) WHERE rn <= 3
