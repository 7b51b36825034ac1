-- Enrollments, learners, graded and passed per enrollment month.
WITH req AS (
    SELECT DISTINCT *, upper(trim(course_code)) AS code,
           CASE lower(trim(request_status))
               WHEN 'pending' THEN 'Pending' WHEN 'completed' THEN 'Completed'
               WHEN 'failed' THEN 'Failed' WHEN 'expired' THEN 'Expired'
               ELSE trim(request_status) END AS status
    FROM training_requests
)
SELECT CAST(date_trunc('month', enrollment_date) AS DATE) AS month, count(*) AS enrollments,
       count(DISTINCT business_employee_id) AS learners, count(score) AS graded,
       count(*) FILTER (WHERE score >= 70) AS passed
FROM req GROUP BY 1
