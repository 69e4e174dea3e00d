-- The fact rebuilt from the corrected events.
WITH corrected AS {{corrected_events}}
SELECT rebuilt.*, change_id
FROM (WITH raw_assessment_events AS (FROM corrected) FROM {{event_fact}}) rebuilt
LEFT JOIN (FROM corrected WHERE change_id IS NOT NULL) USING (event_id)
