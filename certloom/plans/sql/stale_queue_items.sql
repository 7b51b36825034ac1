-- Open queue items whose employee has a newer active request for the same course.
WITH req AS (
    SELECT DISTINCT *, upper(trim(course_code)) AS code,
           CASE lower(trim(request_status))
               WHEN 'pending' THEN 'Pending' WHEN 'completed' THEN 'Completed'
               WHEN 'failed' THEN 'Failed' WHEN 'expired' THEN 'Expired'
               ELSE trim(request_status) END AS status
    FROM training_requests
),
items AS (
    SELECT DISTINCT queue_id, training_request_id, business_employee_id, upper(trim(course_code)) AS code, expiry_date
    FROM expired_certification_queue
    WHERE lower(trim(queue_status)) IN ('pending review', 'notified')
),
cand AS (
    SELECT i.queue_id, i.training_request_id, r.training_request_id AS newer_request_id, r.status AS newer_status,
           row_number() OVER (PARTITION BY i.queue_id ORDER BY r.training_request_id) AS rn
    FROM items i JOIN req r ON r.business_employee_id = i.business_employee_id AND r.code = i.code
     AND r.training_request_id <> i.training_request_id AND r.enrollment_date > i.expiry_date
     AND r.status IN ('Pending', 'Completed')
)
SELECT queue_id, training_request_id, newer_request_id, newer_status FROM cand WHERE rn = 1
