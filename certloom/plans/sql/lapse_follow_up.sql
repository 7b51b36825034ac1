-- Each queue item from expiry through warning and review to renewal, as of 2025-07-01.
WITH warnings AS (
    SELECT unnest(regexp_extract_all(message_text, 'QueueID=(\d+)', 1)) AS queue_id, sent_date
    FROM notification_log WHERE message_text LIKE 'Certification for %'
),
passes AS (
    SELECT training_request_id AS id, business_employee_id AS employee, upper(trim(course_code)) AS code, exam_date, certification_expiry_date AS expiry
    FROM training_requests
    WHERE lower(trim(request_status)) IN ('completed', 'expired') AND exam_date <= DATE '2025-07-01' AND certification_expiry_date >= exam_date
),
traced AS (
    SELECT q.*, upper(trim(q.course_code)) AS code, r.review_date,
           coalesce(d.decision, trim(r.review_decision)) AS decision,
           (SELECT min(sent_date) FROM warnings w WHERE w.queue_id = CAST(q.queue_id AS VARCHAR)) AS warned_at,
           (SELECT min(exam_date) FROM passes p WHERE p.employee = q.business_employee_id AND p.code = upper(trim(q.course_code))
              AND p.id <> q.training_request_id AND p.expiry > q.expiry_date) AS renewed_on
    FROM expired_certification_queue q
    LEFT JOIN (SELECT * FROM certification_release_review
               QUALIFY row_number() OVER (PARTITION BY training_request_id ORDER BY review_id DESC) = 1) r
           ON r.training_request_id = q.training_request_id
    LEFT JOIN (VALUES ('Re-Enroll'), ('Waived'), ('Terminated')) d(decision) ON lower(d.decision) = lower(trim(r.review_decision))
)
SELECT queue_id, training_request_id, business_employee_id, code AS course_code, expiry_date, warned_at,
       decision AS review_decision, review_date AS reviewed_at, renewed_on,
       CAST(greatest(coalesce(renewed_on, DATE '2025-07-01') - expiry_date - 1, 0) AS INTEGER) AS days_uncovered
FROM traced
