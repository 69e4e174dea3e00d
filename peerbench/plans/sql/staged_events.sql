WITH spellings AS (SELECT learner_id AS spelling FROM raw_assessment_events)
SELECT
    e.event_id,
    k.spelling AS raw_learner_id,
    k.learner_id,
    e.session_id AS raw_session_id,
    {{session_key}} AS session_id,
    e.instrument,
    s.* EXCLUDE (event_count),
    d.* EXCLUDE (date_format, event_count)
FROM raw_assessment_events e
JOIN {{learner_keys}} k ON k.spelling IS NOT DISTINCT FROM e.learner_id
JOIN {{score_readings}} s
    ON s.score_raw IS NOT DISTINCT FROM e.score AND s.max_score_raw IS NOT DISTINCT FROM e.max_score
JOIN {{date_readings}} d ON d.assessment_date_raw IS NOT DISTINCT FROM e.assessment_date
