-- The open history row with the latest start (ties: smallest department) per employee.
SELECT business_entity_id, department_id, start_date
FROM (
    SELECT *, row_number() OVER (PARTITION BY business_entity_id
                                 ORDER BY start_date DESC, department_id) AS rn
    FROM employee_department_history WHERE end_date IS NULL
) WHERE rn = 1
