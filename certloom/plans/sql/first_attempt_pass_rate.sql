-- First-attempt outcomes per catalog course.
WITH req AS (
    SELECT DISTINCT *, upper(trim(course_code)) AS code,
           CASE lower(trim(request_status))
               WHEN 'pending' THEN 'Pending' WHEN 'completed' THEN 'Completed'
               WHEN 'failed' THEN 'Failed' WHEN 'expired' THEN 'Expired'
               ELSE trim(request_status) END AS status
    FROM training_requests
),
known AS (SELECT r.* FROM req r WHERE r.code IN (SELECT upper(trim(course_code)) FROM training_course)),
firsts AS (
    SELECT *, row_number() OVER (PARTITION BY business_employee_id, code
                                 ORDER BY enrollment_date, training_request_id) AS rn
    FROM known
)
SELECT c.course_code, count(*) AS pairs, count(f.score) AS first_graded,
       count(*) FILTER (WHERE f.score >= 70) AS passed_first,
       CASE WHEN count(f.score) > 0 THEN (count(*) FILTER (WHERE f.score >= 70)) / count(f.score) END AS pass_rate
FROM firsts f JOIN training_course c ON upper(trim(c.course_code)) = f.code
WHERE f.rn = 1 GROUP BY c.course_code
