SELECT
    e.learner_id,
    valid_from,
    valid_until,
    status,
    count(*) AS event_count,
    min(assessment_date) AS first_date,
    max(assessment_date) AS last_date,
    lower(trim(status, {{padding}})) = 'active' AS is_misspelled_active
FROM {{staged_events}} e
ASOF JOIN (SELECT *, coalesce(valid_from, '0001-01-01') AS since FROM {{learner_status_history}}) h
    ON h.learner_id = e.learner_id AND e.assessment_date >= h.since
WHERE assessment_date_quality = 'in_expected_window' AND status <> 'Active'
GROUP BY ALL
