-- State changes without their log entries since 2024-07-01, and log entries without their state change.
WITH confirmations AS (
    SELECT notification_id, regexp_extract_all(message_text, 'RequestID=(\d+)', 1) AS ids
    FROM notification_log WHERE lower(trim(notification_type)) = 'enrollment confirmation'
),
confirmed AS (SELECT DISTINCT unnest(ids) AS id FROM confirmations),
warned AS (
    SELECT DISTINCT unnest(regexp_extract_all(message_text, 'QueueID=(\d+)', 1)) AS id
    FROM notification_log WHERE lower(trim(notification_type)) = 'expiry warning'
),
audited AS (
    SELECT DISTINCT unnest(regexp_extract_all(error_message, 'QueueID=(\d+)', 1)) AS id
    FROM error_log WHERE lower(trim(log_category)) = 'audit' AND starts_with(error_message, 'Review completed for ')
),
existing AS (SELECT DISTINCT CAST(training_request_id AS VARCHAR) AS id FROM training_requests),
matched AS (SELECT notification_id FROM (SELECT notification_id, unnest(ids) AS id FROM confirmations) JOIN existing USING (id)),
items AS (SELECT *, lower(trim(queue_status)) AS status FROM expired_certification_queue)
SELECT DISTINCT 'enrollment_unconfirmed' AS gap, training_request_id AS record_id FROM training_requests
WHERE created_date >= TIMESTAMP '2024-07-01' AND CAST(training_request_id AS VARCHAR) NOT IN (SELECT id FROM confirmed)
UNION ALL
SELECT DISTINCT 'confirmation_unmatched', notification_id FROM confirmations
WHERE notification_id NOT IN (SELECT notification_id FROM matched)
UNION ALL
SELECT 'item_unwarned', queue_id FROM items
WHERE status = 'notified' AND queued_date >= TIMESTAMP '2024-07-01' AND CAST(queue_id AS VARCHAR) NOT IN (SELECT id FROM warned)
UNION ALL
SELECT 'item_unreviewed', queue_id FROM items
WHERE status = 'resolved' AND training_request_id NOT IN (SELECT training_request_id FROM certification_release_review)
UNION ALL
SELECT 'review_unresolved', review_id FROM certification_release_review
WHERE training_request_id NOT IN (SELECT training_request_id FROM items WHERE status = 'resolved')
UNION ALL
SELECT 'review_unaudited', review_id FROM certification_release_review
WHERE review_date >= TIMESTAMP '2024-07-01' AND training_request_id NOT IN (
    SELECT training_request_id FROM items WHERE CAST(queue_id AS VARCHAR) IN (SELECT id FROM audited))
