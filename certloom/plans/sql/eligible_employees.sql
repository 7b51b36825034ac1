-- Current employees without an active SAF-101 request.
WITH req AS (
    SELECT DISTINCT *, upper(trim(course_code)) AS code,
           CASE lower(trim(request_status))
               WHEN 'pending' THEN 'Pending' WHEN 'completed' THEN 'Completed'
               WHEN 'failed' THEN 'Failed' WHEN 'expired' THEN 'Expired'
               ELSE trim(request_status) END AS status
    FROM training_requests
)
SELECT e.business_entity_id FROM employee e
WHERE e.current_flag
  AND NOT EXISTS (SELECT 1 FROM req r WHERE r.business_employee_id = e.business_entity_id
                  AND r.code = 'SAF-101' AND r.status IN ('Pending', 'Completed'))
