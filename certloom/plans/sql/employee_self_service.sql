-- Each employee login's own requests; admin logins see every request.
WITH req AS (
    SELECT DISTINCT *, upper(trim(course_code)) AS code,
           CASE lower(trim(request_status))
               WHEN 'pending' THEN 'Pending' WHEN 'completed' THEN 'Completed'
               WHEN 'failed' THEN 'Failed' WHEN 'expired' THEN 'Expired'
               ELSE trim(request_status) END AS status
    FROM training_requests
),
scopes AS (
    SELECT DISTINCT login, 'all' AS scope, CAST(NULL AS BIGINT) AS scope_id
    FROM principals WHERE role_name IN ('HR_Admin', 'sysadmin', 'dbo')
    UNION
    SELECT DISTINCT login, 'department', CASE WHEN strpos(lower(login), lower('_Mgr_')) > 0
            AND regexp_full_match(trim(substr(login, strpos(lower(login), lower('_Mgr_')) + length('_Mgr_'), 10)), '[+-]?[0-9]+')
       THEN CAST(trim(substr(login, strpos(lower(login), lower('_Mgr_')) + length('_Mgr_'), 10)) AS BIGINT) END
    FROM principals WHERE role_name = 'HR_Manager'
    UNION
    SELECT DISTINCT login, 'employee', CASE WHEN strpos(lower(login), lower('_Emp_')) > 0
            AND regexp_full_match(trim(substr(login, strpos(lower(login), lower('_Emp_')) + length('_Emp_'), 10)), '[+-]?[0-9]+')
       THEN CAST(trim(substr(login, strpos(lower(login), lower('_Emp_')) + length('_Emp_'), 10)) AS BIGINT) END
    FROM principals WHERE role_name = 'Employee_Client'
),
admins AS (SELECT login FROM scopes WHERE scope = 'all'),
emps AS (SELECT login, scope_id FROM scopes WHERE scope = 'employee' AND scope_id IS NOT NULL
         AND login NOT IN (SELECT login FROM admins)),
rows AS (
    SELECT r.training_request_id, r.business_employee_id, p.first_name, p.last_name, c.course_code,
           c.course_name, r.enrollment_date, r.exam_date, r.score,
           CASE WHEN r.score IS NULL THEN 'Not Graded' WHEN r.score >= 70 THEN 'Pass'
                WHEN r.score >= 50 THEN 'Conditional' ELSE 'Fail' END AS score_class,
           r.certification_expiry_date, r.request_status, r.department_id
    FROM req r
    JOIN training_course c ON upper(trim(c.course_code)) = r.code
    JOIN person p ON p.business_entity_id = r.business_employee_id
)
SELECT a.login, x.* FROM admins a, rows x
UNION ALL
SELECT g.login, x.* FROM emps g JOIN rows x ON x.business_employee_id = g.scope_id
