-- Requirement inserts: first call per new (department, course) pair of known department and course.
WITH calls AS (
    SELECT DISTINCT call_id, department_id, upper(trim(course_code)) AS code FROM procedure_calls
    WHERE object_name = 'department_training_requirement' AND action_name = 'INSERT'
),
ok AS (
    SELECT department_id, code, min(call_id) AS call_id FROM calls
    WHERE department_id IN (SELECT department_id FROM department)
      AND code IN (SELECT upper(trim(course_code)) FROM training_course)
      AND (department_id, code) NOT IN (SELECT (department_id, upper(trim(course_code)))
                                        FROM department_training_requirement)
    GROUP BY ALL
)
SELECT call_id,
       (SELECT max(requirement_id) FROM department_training_requirement) + row_number() OVER (ORDER BY call_id)
           AS requirement_id,
       department_id, code AS course_code, true AS is_required, TIMESTAMP '2025-07-01 00:00:00' AS created_date
FROM ok
