SELECT event_id, raw_learner_id, raw_session_id, assessment_date_raw, assessment_date
FROM {{staged_events}}
WHERE assessment_date NOT BETWEEN '2024-08-01' AND '2025-06-30'
