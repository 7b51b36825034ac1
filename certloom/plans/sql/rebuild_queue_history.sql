-- Monthly sweeps from 2019-02-01 to 2025-07-01 replayed from an empty queue: the first run after expiry.
WITH req AS (
    SELECT DISTINCT *, upper(trim(course_code)) AS code,
           CASE lower(trim(request_status))
               WHEN 'pending' THEN 'Pending' WHEN 'completed' THEN 'Completed'
               WHEN 'failed' THEN 'Failed' WHEN 'expired' THEN 'Expired'
               ELSE trim(request_status) END AS status
    FROM training_requests
),
runs AS (SELECT CAST(m AS DATE) AS run_date
         FROM generate_series(DATE '2019-02-01', DATE '2025-07-01', INTERVAL 1 MONTH) g(m)),
due AS (
    SELECT r.training_request_id, min(u.run_date) AS run_date, any_value(r.certification_expiry_date) AS expiry
    FROM req r JOIN runs u ON r.certification_expiry_date < u.run_date
    WHERE r.status IN ('Expired', 'Completed', 'Failed') AND r.certification_expiry_date < DATE '2025-07-01'
    GROUP BY r.training_request_id
)
SELECT training_request_id, run_date, CAST(datediff('day', expiry, run_date) AS INTEGER) AS days_overdue,
       row_number() OVER (ORDER BY run_date, training_request_id) AS queue_id
FROM due
