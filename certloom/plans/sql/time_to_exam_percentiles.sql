-- Exact median and 90th percentile of enrollment-to-exam days per course.
WITH req AS (
    SELECT DISTINCT *, upper(trim(course_code)) AS code,
           CASE lower(trim(request_status))
               WHEN 'pending' THEN 'Pending' WHEN 'completed' THEN 'Completed'
               WHEN 'failed' THEN 'Failed' WHEN 'expired' THEN 'Expired'
               ELSE trim(request_status) END AS status
    FROM training_requests
),
v AS (
    SELECT code, datediff('day', enrollment_date, exam_date) AS days FROM req
    WHERE exam_date IS NOT NULL AND exam_date >= enrollment_date
),
ranked AS (
    SELECT code, days, row_number() OVER (PARTITION BY code ORDER BY days) AS rn, count(*) OVER (PARTITION BY code) AS n
    FROM v
)
SELECT code AS course_code, max(n) AS exams,
       CAST(min(days) FILTER (WHERE rn >= ceil(0.5 * n)) AS INTEGER) AS p50_days,
       CAST(min(days) FILTER (WHERE rn >= ceil(0.9 * n)) AS INTEGER) AS p90_days
FROM ranked GROUP BY code
