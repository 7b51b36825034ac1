-- Outcome of every requested deletion.
SELECT DISTINCT d.training_request_id,
       CASE WHEN d.training_request_id NOT IN (SELECT training_request_id FROM training_requests) THEN 'not found'
            WHEN d.training_request_id IN (SELECT training_request_id FROM expired_certification_queue) THEN 'blocked'
            ELSE 'deleted' END AS outcome
FROM procedure_calls d
WHERE d.object_name = 'training_requests' AND d.action_name = 'DELETE' AND d.training_request_id IS NOT NULL
