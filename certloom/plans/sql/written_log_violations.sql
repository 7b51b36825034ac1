-- Broken keys, references, allowed values and lengths in the review table and the error log.
WITH findings AS (
    SELECT 'certification_release_review' AS table_name, review_id AS id, unnest([
        CASE WHEN count(*) OVER (PARTITION BY review_id) > 1 THEN 'primary_key' END,
        CASE WHEN training_request_id NOT IN (SELECT training_request_id FROM training_requests) THEN 'request_unknown' END,
        CASE WHEN lower(trim(review_decision)) NOT IN ('re-enroll', 'waived', 'terminated') THEN 'decision_value' END,
        CASE WHEN trim(reviewed_by) = '' THEN 'reviewer_blank' END,
        CASE WHEN length(rtrim(reviewed_by)) > 100 THEN 'reviewer_length' END,
        CASE WHEN length(rtrim(review_notes)) > 500 THEN 'notes_length' END]) AS rule_name
    FROM certification_release_review
    UNION ALL
    SELECT 'error_log', error_log_id, unnest([
        CASE WHEN count(*) OVER (PARTITION BY error_log_id) > 1 THEN 'primary_key' END,
        CASE WHEN lower(trim(log_category)) NOT IN ('error', 'audit', 'warning') THEN 'category_value' END,
        CASE WHEN length(rtrim(error_message)) > 4000 THEN 'message_length' END,
        CASE WHEN length(rtrim(error_procedure)) > 200 THEN 'procedure_length' END])
    FROM error_log
)
SELECT table_name, rule_name, CAST(id AS VARCHAR) AS key_value, count(*) AS row_count
FROM findings WHERE rule_name IS NOT NULL GROUP BY ALL
