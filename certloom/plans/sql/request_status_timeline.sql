-- Logged status changes per request, checked against the previous entry and today's status.
WITH entries AS (
    SELECT DISTINCT error_log_id, logged_date, regexp_extract(
        error_message, '^TrainingRequestID=(\d+) status changed from \[([^\]]*)\] to \[([^\]]*)\] by ((?s:.*))$',
        ['id', 'old', 'new', 'actor']) AS m
    FROM error_log WHERE lower(trim(log_category)) = 'audit'
),
spelled AS (
    SELECT error_log_id, CAST(m.id AS BIGINT) AS training_request_id, m.actor AS actor, logged_date,
           coalesce(o.status, trim(m.old)) AS old_status, coalesce(n.status, trim(m.new)) AS new_status
    FROM entries
    LEFT JOIN (VALUES ('Pending'), ('Completed'), ('Failed'), ('Expired')) o(status) ON lower(o.status) = lower(trim(m.old))
    LEFT JOIN (VALUES ('Pending'), ('Completed'), ('Failed'), ('Expired')) n(status) ON lower(n.status) = lower(trim(m.new))
    WHERE m.id <> ''
),
today AS (
    SELECT DISTINCT training_request_id, coalesce(s.status, trim(request_status)) AS status
    FROM training_requests
    LEFT JOIN (VALUES ('Pending'), ('Completed'), ('Failed'), ('Expired')) s(status) ON lower(s.status) = lower(trim(request_status))
)
SELECT error_log_id, e.training_request_id, CAST(row_number() OVER w AS INTEGER) AS change_number, old_status, new_status, actor,
       logged_date AS changed_at, lead(logged_date) OVER w AS next_change_at,
       coalesce(old_status <> lag(new_status) OVER w, false) AS gap_before,
       CASE WHEN row_number() OVER w = count(*) OVER (PARTITION BY e.training_request_id) THEN new_status = status END AS matches_today
FROM spelled e LEFT JOIN today t ON t.training_request_id = e.training_request_id
WINDOW w AS (PARTITION BY e.training_request_id ORDER BY error_log_id)
