-- Request counts by status at department-course, department and total level.
WITH req AS (
    SELECT DISTINCT *, upper(trim(course_code)) AS code,
           CASE lower(trim(request_status))
               WHEN 'pending' THEN 'Pending' WHEN 'completed' THEN 'Completed'
               WHEN 'failed' THEN 'Failed' WHEN 'expired' THEN 'Expired'
               ELSE trim(request_status) END AS status
    FROM training_requests
),
g AS (
    SELECT grouping(department_id, code) AS gid, department_id, code, count(*) AS requests,
           count(*) FILTER (WHERE status = 'Pending') AS pending,
           count(*) FILTER (WHERE status = 'Completed') AS completed,
           count(*) FILTER (WHERE status = 'Failed') AS failed,
           count(*) FILTER (WHERE status = 'Expired') AS expired
    FROM req GROUP BY ROLLUP (department_id, code)
)
SELECT CASE gid WHEN 0 THEN 'department_course' WHEN 1 THEN 'department' ELSE 'total' END AS level,
       department_id, code AS course_code, requests, pending, completed, failed, expired
FROM g
