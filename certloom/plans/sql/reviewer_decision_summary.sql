-- Review calls per normalised reviewer and decision.
SELECT CASE WHEN reviewed_by IS NULL OR length(trim(reviewed_by)) = 0 THEN '(none)'
            ELSE lower(trim(reviewed_by)) END AS reviewer,
       CASE WHEN review_decision IS NULL THEN '(none)'
            WHEN lower(trim(review_decision)) = 're-enroll' THEN 'Re-Enroll'
            WHEN lower(trim(review_decision)) = 'waived' THEN 'Waived'
            WHEN lower(trim(review_decision)) = 'terminated' THEN 'Terminated'
            ELSE 'invalid' END AS review_decision,
       count(*) AS calls, count(DISTINCT queue_id) AS items
FROM (SELECT DISTINCT * FROM procedure_calls
      WHERE object_name = 'process_certification_review' AND action_name = 'EXECUTE')
GROUP BY ALL
