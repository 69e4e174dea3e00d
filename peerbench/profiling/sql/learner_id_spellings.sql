WITH spellings AS (
    SELECT learner_id AS spelling, true AS on_roster FROM raw_learners
    UNION ALL
    SELECT learner_id, false FROM raw_assessment_events
)
SELECT
    s.spelling AS raw_learner_id,
    k.learner_id,
    count(*) FILTER (on_roster) AS roster_rows,
    count(*) FILTER (NOT on_roster) AS event_rows
FROM spellings s
JOIN {{learner_keys}} k ON k.spelling IS NOT DISTINCT FROM s.spelling
GROUP BY ALL
