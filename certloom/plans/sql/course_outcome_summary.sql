-- Outcome counts and mean score of every catalog course.
WITH req AS (
    SELECT DISTINCT *, upper(trim(course_code)) AS code,
           CASE lower(trim(request_status))
               WHEN 'pending' THEN 'Pending' WHEN 'completed' THEN 'Completed'
               WHEN 'failed' THEN 'Failed' WHEN 'expired' THEN 'Expired'
               ELSE trim(request_status) END AS status
    FROM training_requests
),
agg AS (
    SELECT code, count(*) AS requests, count(DISTINCT business_employee_id) AS learners, count(score) AS graded,
           count(*) FILTER (WHERE score >= 70) AS pass_count,
           count(*) FILTER (WHERE score >= 50 AND score < 70) AS conditional_count,
           count(*) FILTER (WHERE score < 50) AS fail_count,
           CAST(sum(CAST(round(score * 100) AS BIGINT)) AS DOUBLE) / (count(score) * 100) AS mean_score
    FROM req GROUP BY code
)
SELECT c.course_code, coalesce(a.requests, 0) AS requests, coalesce(a.learners, 0) AS learners,
       coalesce(a.graded, 0) AS graded, coalesce(a.pass_count, 0) AS pass_count,
       coalesce(a.conditional_count, 0) AS conditional_count, coalesce(a.fail_count, 0) AS fail_count,
       a.mean_score
FROM training_course c LEFT JOIN agg a ON a.code = upper(trim(c.course_code))
