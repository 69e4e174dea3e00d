-- The mart rebuilt from the corrected events and the updated roster, beside the old statuses.
WITH corrected AS {{corrected_events}},
updated AS {{updated_roster}}
SELECT rebuilt.*, earlier.monitor_status AS previous_status
FROM (
    WITH raw_assessment_events AS (FROM corrected), raw_learners AS (FROM updated)
    FROM {{progression_mart}}
) rebuilt
LEFT JOIN {{progression_mart}} earlier
    ON earlier.learner_id IS NOT DISTINCT FROM rebuilt.learner_id
    AND earlier.competency_domain IS NOT DISTINCT FROM rebuilt.competency_domain
