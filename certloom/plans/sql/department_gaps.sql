-- Required pairs of current staff (per open history row) with no active request, per department.
WITH req AS (
    SELECT DISTINCT *, upper(trim(course_code)) AS code,
           CASE lower(trim(request_status))
               WHEN 'pending' THEN 'Pending' WHEN 'completed' THEN 'Completed'
               WHEN 'failed' THEN 'Failed' WHEN 'expired' THEN 'Expired'
               ELSE trim(request_status) END AS status
    FROM training_requests
),
gaps AS (
    SELECT h.department_id, h.business_entity_id
    FROM employee_department_history h
    JOIN employee e ON e.business_entity_id = h.business_entity_id AND e.current_flag
    JOIN department_training_requirement rq ON rq.department_id = h.department_id AND rq.is_required
    WHERE h.end_date IS NULL
      AND NOT EXISTS (SELECT 1 FROM req r WHERE r.business_employee_id = h.business_entity_id
                      AND r.code = upper(trim(rq.course_code)) AND r.status IN ('Pending', 'Completed'))
)
SELECT g.department_id, d.name AS department_name, count(*) AS missing_count,
       min(g.business_entity_id) AS sample_employee_id
FROM gaps g JOIN department d ON d.department_id = g.department_id
GROUP BY g.department_id, d.name
