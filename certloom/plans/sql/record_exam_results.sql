-- Exam results applied per request: the highest accepted call wins.
WITH req AS (
    SELECT DISTINCT *, upper(trim(course_code)) AS code,
           CASE lower(trim(request_status))
               WHEN 'pending' THEN 'Pending' WHEN 'completed' THEN 'Completed'
               WHEN 'failed' THEN 'Failed' WHEN 'expired' THEN 'Expired'
               ELSE trim(request_status) END AS status
    FROM training_requests
),
calls AS (
    SELECT DISTINCT * FROM procedure_calls WHERE object_name = 'training_requests' AND action_name = 'UPDATE'
),
ok AS (
    SELECT c.*, r.code, row_number() OVER (PARTITION BY c.training_request_id ORDER BY c.call_id DESC) AS rn
    FROM calls c JOIN req r ON r.training_request_id = c.training_request_id
    WHERE c.exam_date IS NOT NULL AND c.score IS NOT NULL AND c.exam_date >= r.enrollment_date
      AND c.score >= 0 AND c.score <= 100
),
applied AS (
    SELECT o.*, CASE WHEN o.request_status IS NOT NULL AND length(trim(o.request_status)) > 0 THEN
                     CASE lower(trim(o.request_status)) WHEN 'pending' THEN 'Pending' WHEN 'completed' THEN 'Completed'
                          WHEN 'failed' THEN 'Failed' WHEN 'expired' THEN 'Expired' ELSE trim(o.request_status) END
                     WHEN o.score >= 70 THEN 'Completed' ELSE 'Failed' END AS new_status
    FROM ok o WHERE rn = 1
)
SELECT a.training_request_id, a.exam_date, a.score, a.new_status AS request_status,
       CASE WHEN a.certification_expiry_date IS NOT NULL THEN a.certification_expiry_date
            WHEN a.new_status = 'Completed' THEN CAST(a.exam_date + to_months(c.validity_months) AS DATE) END
           AS certification_expiry_date
FROM applied a LEFT JOIN training_course c ON upper(trim(c.course_code)) = a.code
