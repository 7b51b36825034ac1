-- Queue items per status and age bucket on 2025-07-01.
WITH q AS (
    SELECT DISTINCT queue_id, expiry_date,
           CASE lower(trim(queue_status)) WHEN 'pending review' THEN 'Pending Review'
               WHEN 'notified' THEN 'Notified' WHEN 'resolved' THEN 'Resolved' ELSE trim(queue_status) END AS qs,
           datediff('day', expiry_date, DATE '2025-07-01') AS age
    FROM expired_certification_queue
)
SELECT qs AS queue_status,
       CASE WHEN age <= 30 THEN '0-30' WHEN age <= 90 THEN '31-90' WHEN age <= 365 THEN '91-365' ELSE 'over 365' END
           AS age_bucket,
       count(*) AS items, min(expiry_date) AS oldest_expiry
FROM q GROUP BY ALL
