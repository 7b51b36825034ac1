-- Employees with inconsistent department history.
WITH h AS (SELECT DISTINCT * FROM employee_department_history),
two_open AS (
    SELECT business_entity_id, 'two_open' AS anomaly FROM h WHERE end_date IS NULL
    GROUP BY 1 HAVING count(*) > 1
),
overlap AS (
    SELECT DISTINCT a.business_entity_id, 'overlap' AS anomaly
    FROM h a JOIN h b ON a.business_entity_id = b.business_entity_id
     AND (a.department_id, a.start_date) <> (b.department_id, b.start_date)
     AND a.start_date <= coalesce(b.end_date, DATE '9999-12-31')
     AND b.start_date <= coalesce(a.end_date, DATE '9999-12-31')
),
opened AS (SELECT DISTINCT business_entity_id FROM h WHERE end_date IS NULL)
SELECT * FROM two_open
UNION ALL SELECT * FROM overlap
UNION ALL SELECT e.business_entity_id, 'no_open_current' FROM employee e
    WHERE e.current_flag AND e.business_entity_id NOT IN (SELECT business_entity_id FROM opened)
UNION ALL SELECT e.business_entity_id, 'open_former' FROM employee e
    WHERE NOT e.current_flag AND e.business_entity_id IN (SELECT business_entity_id FROM opened)
