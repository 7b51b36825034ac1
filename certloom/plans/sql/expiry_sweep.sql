-- New queue items from the sweep of 2025-07-01.
WITH req AS (
    SELECT DISTINCT *, upper(trim(course_code)) AS code,
           CASE lower(trim(request_status))
               WHEN 'pending' THEN 'Pending' WHEN 'completed' THEN 'Completed'
               WHEN 'failed' THEN 'Failed' WHEN 'expired' THEN 'Expired'
               ELSE trim(request_status) END AS status
    FROM training_requests
),
swept AS (
    SELECT *, CASE WHEN status = 'Completed' AND certification_expiry_date < DATE '2025-07-01' THEN 'Expired'
                   ELSE status END AS new_status
    FROM req
),
due AS (
    SELECT * FROM swept WHERE new_status IN ('Expired', 'Completed', 'Failed')
      AND certification_expiry_date < DATE '2025-07-01'
      AND training_request_id NOT IN (SELECT training_request_id FROM expired_certification_queue)
)
SELECT (SELECT max(queue_id) FROM expired_certification_queue) + row_number() OVER (ORDER BY training_request_id)
           AS queue_id,
       training_request_id, business_employee_id, code AS course_code, certification_expiry_date AS expiry_date,
       CAST(datediff('day', certification_expiry_date, DATE '2025-07-01') AS INTEGER) AS days_overdue,
       'Pending Review' AS queue_status, TIMESTAMP '2025-07-01 00:00:00' AS queued_date
FROM due
