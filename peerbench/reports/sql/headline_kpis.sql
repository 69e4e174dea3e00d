SELECT
    (SELECT count(*) FILTER (status = 'Active') FROM {{learner_dimension}}) AS active_learners,
    count(*) FILTER (monitor_status = 'monitor') AS monitor_pairs,
    count(DISTINCT learner_id) FILTER (monitor_status = 'monitor') AS monitor_learners,
    count(*) FILTER (monitor_status = 'strength') AS strength_pairs,
    count(*) FILTER (monitor_status = 'limited_evidence') AS limited_evidence_pairs,
    (SELECT count(*) FILTER (use_in_indicator IS FALSE) FROM {{event_fact}}) AS not_indicator_events
FROM {{progression_mart}}
