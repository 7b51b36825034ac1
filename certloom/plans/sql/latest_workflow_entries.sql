with entries as (
    select distinct 'queue' as source, queue_id as entry_id, training_request_id, queue_status as detail,
        queued_date as entry_date, 10 as wanted
    from expired_certification_queue
    union all
    select distinct 'review', review_id, training_request_id, review_decision, review_date, 5
    from certification_release_review
    union all
    select distinct 'audit', error_log_id, null::bigint, error_message, logged_date, 5
    from error_log where lower(trim(log_category)) = 'audit'
)
select source, row_number() over (partition by source order by entry_id desc)::int as rank, entry_id,
    training_request_id, detail, entry_date
from entries
qualify rank <= wanted
