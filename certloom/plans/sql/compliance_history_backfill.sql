-- Department compliance on every month end from 2024-07 to 2025-06.
WITH req AS (
    SELECT DISTINCT *, upper(trim(course_code)) AS code,
           CASE lower(trim(request_status))
               WHEN 'pending' THEN 'Pending' WHEN 'completed' THEN 'Completed'
               WHEN 'failed' THEN 'Failed' WHEN 'expired' THEN 'Expired'
               ELSE trim(request_status) END AS status
    FROM training_requests
),
ends AS (
    SELECT CAST(last_day(m) AS DATE) AS d
    FROM generate_series(DATE '2024-07-01', DATE '2025-06-01', INTERVAL 1 MONTH) g(m)
),
pairs AS (
    SELECT DISTINCT e.d, h.department_id, h.business_entity_id AS emp, upper(trim(rq.course_code)) AS code
    FROM ends e
    JOIN employee_department_history h ON h.start_date <= e.d AND (h.end_date IS NULL OR h.end_date >= e.d)
    JOIN department_training_requirement rq ON rq.department_id = h.department_id AND rq.is_required
),
ok AS (
    SELECT DISTINCT e.d, r.business_employee_id AS emp, r.code
    FROM ends e JOIN req r ON r.status IN ('Completed', 'Expired') AND r.exam_date <= e.d
     AND r.certification_expiry_date >= e.d
)
SELECT p.d AS month_end, p.department_id, count(*) AS required_pairs, count(ok.emp) AS compliant_pairs
FROM pairs p LEFT JOIN ok ON ok.d = p.d AND ok.emp = p.emp AND ok.code = p.code
GROUP BY ALL
