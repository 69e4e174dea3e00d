SELECT
    event_id, raw_learner_id, raw_session_id, score_raw, max_score_raw, profile_label AS score_class
FROM {{staged_events}}
JOIN {{score_class_labels}} USING (score_quality_status)
WHERE max_score_numeric > 0 AND score_numeric NOT BETWEEN 0 AND max_score_numeric
