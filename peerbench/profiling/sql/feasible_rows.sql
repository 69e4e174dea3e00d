WITH events AS {{staged_events}}
SELECT
    coalesce(e.learner_id, '') AS learner_id,
    e.cohort_year,
    coalesce(k.competency_domain, '') AS competency_domain,
    e.score_pct
FROM {{screened_events}} e
JOIN (SELECT DISTINCT session_id, competency_domain FROM {{staged_links}}) k
    ON k.session_id IS NOT DISTINCT FROM e.session_id
WHERE e.profile_outcome = 'kept'
