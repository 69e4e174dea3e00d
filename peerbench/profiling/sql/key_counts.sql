-- The rows of every key of every source, with a missing key as the empty string.
SELECT dataset, coalesce(id, '') AS normalized_id, count(*) AS row_count
FROM (
    SELECT 'raw_learners' AS dataset, learner_id AS id FROM {{staged_learners}}
    UNION ALL SELECT 'raw_curricular_experiences', {{session_key}} FROM raw_curricular_experiences
    UNION ALL SELECT 'raw_competency_crosswalk', {{session_key}} FROM raw_competency_crosswalk
    UNION ALL SELECT 'raw_assessment_events', event_id FROM raw_assessment_events
)
GROUP BY ALL
