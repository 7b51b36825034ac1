-- Score class of every request, one row per request id.
WITH req AS (
    SELECT DISTINCT *, upper(trim(course_code)) AS code,
           CASE lower(trim(request_status))
               WHEN 'pending' THEN 'Pending' WHEN 'completed' THEN 'Completed'
               WHEN 'failed' THEN 'Failed' WHEN 'expired' THEN 'Expired'
               ELSE trim(request_status) END AS status
    FROM training_requests
)
SELECT r.training_request_id, r.score,
       CASE WHEN r.score IS NULL THEN 'Not Graded' WHEN r.score >= 70 THEN 'Pass'
            WHEN r.score >= 50 THEN 'Conditional' ELSE 'Fail' END AS score_class
FROM req r
