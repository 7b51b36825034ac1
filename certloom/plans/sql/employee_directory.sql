-- Current employees with trimmed names and title and their current department.
WITH cur AS (
    SELECT business_entity_id, department_id FROM (
        SELECT *, row_number() OVER (PARTITION BY business_entity_id
                                     ORDER BY start_date DESC, department_id) AS rn
        FROM employee_department_history WHERE end_date IS NULL
    ) WHERE rn = 1
)
SELECT e.business_entity_id,
       regexp_replace(p.first_name, '^\s+|\s+$', '', 'g') AS first_name,
       regexp_replace(p.last_name, '^\s+|\s+$', '', 'g') AS last_name,
       regexp_replace(e.job_title, '^\s+|\s+$', '', 'g') AS job_title,
       cur.department_id, d.name AS department_name
FROM employee e
LEFT JOIN person p ON p.business_entity_id = e.business_entity_id
LEFT JOIN cur ON cur.business_entity_id = e.business_entity_id
LEFT JOIN department d ON d.department_id = cur.department_id
WHERE e.current_flag
