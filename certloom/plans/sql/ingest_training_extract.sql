-- Rows read and distinct rows of every landed table.
SELECT 'department' AS table_name, (SELECT count(*) FROM department) AS rows_read,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM department)) AS distinct_rows
UNION ALL SELECT 'training_course', (SELECT count(*) FROM training_course),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM training_course))
UNION ALL SELECT 'department_training_requirement', (SELECT count(*) FROM department_training_requirement),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM department_training_requirement))
UNION ALL SELECT 'role_grants', (SELECT count(*) FROM role_grants),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM role_grants))
UNION ALL SELECT 'employee', (SELECT count(*) FROM employee), (SELECT count(*) FROM (SELECT DISTINCT * FROM employee))
UNION ALL SELECT 'person', (SELECT count(*) FROM person), (SELECT count(*) FROM (SELECT DISTINCT * FROM person))
UNION ALL SELECT 'employee_department_history', (SELECT count(*) FROM employee_department_history),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM employee_department_history))
UNION ALL SELECT 'training_requests', (SELECT count(*) FROM training_requests),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM training_requests))
UNION ALL SELECT 'expired_certification_queue', (SELECT count(*) FROM expired_certification_queue),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM expired_certification_queue))
UNION ALL SELECT 'notification_log', (SELECT count(*) FROM notification_log),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM notification_log))
UNION ALL SELECT 'principals', (SELECT count(*) FROM principals),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM principals))
UNION ALL SELECT 'procedure_calls', (SELECT count(*) FROM procedure_calls),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM procedure_calls))
