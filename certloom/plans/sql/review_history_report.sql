with item as (
    select r.review_id, max({'d': q.queued_date, 'id': q.queue_id}) as best
    from certification_release_review r
    join expired_certification_queue q
        on q.training_request_id = r.training_request_id and q.queued_date <= r.review_date
    where lower(trim(q.queue_status)) = 'resolved'
    group by r.review_id
), request as (
    select distinct training_request_id, lower(trim(request_status)) as status from training_requests
), review as (
    select r.*, case when trim(reviewed_by) = '' then '(none)' else lower(trim(reviewed_by)) end as reviewer,
        case lower(trim(review_decision)) when 're-enroll' then 'Re-Enroll' when 'waived' then 'Waived'
            when 'terminated' then 'Terminated' else 'invalid' end as decision
    from certification_release_review r
)
select r.reviewer, r.decision as review_decision, count(*) as reviews,
    count(distinct q.training_request_id) as requests, count(distinct i.best.id) as items,
    avg(date_diff('day', i.best.d::date, r.review_date::date)) as mean_days,
    count(*) filter (where (r.decision, q.status) in
        (('Re-Enroll', 'expired'), ('Waived', 'completed'), ('Terminated', 'failed'))) as still_in_effect,
    max(r.review_date) as last_review
from review r
left join item i on i.review_id = r.review_id
left join request q on q.training_request_id = r.training_request_id
group by r.reviewer, r.decision
