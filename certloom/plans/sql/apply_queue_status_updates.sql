-- Queue status updates applied one call at a time per item (a recursive walk in call order).
WITH RECURSIVE calls AS (
    SELECT call_id, queue_id,
           CASE lower(trim(queue_status)) WHEN 'pending review' THEN 'Pending Review' WHEN 'notified' THEN 'Notified'
                WHEN 'resolved' THEN 'Resolved' END AS new_status,
           row_number() OVER (PARTITION BY queue_id ORDER BY call_id) AS k
    FROM (SELECT DISTINCT * FROM procedure_calls
          WHERE object_name = 'expired_certification_queue' AND action_name = 'UPDATE')
),
items AS (
    SELECT DISTINCT queue_id,
           CASE lower(trim(queue_status)) WHEN 'pending review' THEN 'Pending Review' WHEN 'notified' THEN 'Notified'
                WHEN 'resolved' THEN 'Resolved' ELSE trim(queue_status) END AS stored
    FROM expired_certification_queue
),
lvl(s, l) AS (VALUES ('Pending Review', 0), ('Notified', 1), ('Resolved', 2)),
walk AS (
    SELECT c.queue_id, c.k, c.call_id, i.stored AS old_status, c.new_status,
           (nl.l = ol.l OR nl.l = ol.l + 1) AS accepted,
           CASE WHEN nl.l = ol.l OR nl.l = ol.l + 1 THEN c.new_status ELSE i.stored END AS after
    FROM calls c JOIN items i ON i.queue_id = c.queue_id
    LEFT JOIN lvl ol ON ol.s = i.stored LEFT JOIN lvl nl ON nl.s = c.new_status
    WHERE c.k = 1
    UNION ALL
    SELECT c.queue_id, c.k, c.call_id, w.after, c.new_status,
           (nl.l = ol.l OR nl.l = ol.l + 1),
           CASE WHEN nl.l = ol.l OR nl.l = ol.l + 1 THEN c.new_status ELSE w.after END
    FROM walk w JOIN calls c ON c.queue_id = w.queue_id AND c.k = w.k + 1
    LEFT JOIN lvl ol ON ol.s = w.after LEFT JOIN lvl nl ON nl.s = c.new_status
)
SELECT c.call_id, c.queue_id, w.old_status, c.new_status, coalesce(w.accepted, false) AS accepted,
       CAST(CASE WHEN w.call_id IS NOT NULL AND NOT coalesce(w.accepted, false) THEN 50010 END AS INTEGER)
           AS error_number
FROM calls c LEFT JOIN walk w ON w.call_id = c.call_id
