-- Distinct current employees with an open history row, for every department.
SELECT d.department_id, d.name,
       (SELECT count(DISTINCT h.business_entity_id)
        FROM employee_department_history h JOIN employee e ON e.business_entity_id = h.business_entity_id
        WHERE h.end_date IS NULL AND e.current_flag AND h.department_id = d.department_id) AS headcount
FROM department d
