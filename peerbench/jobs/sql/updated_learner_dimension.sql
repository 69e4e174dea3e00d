-- The dimension rebuilt from the updated roster.
WITH updated AS {{updated_roster}}
SELECT
    rebuilt.*,
    CASE
        WHEN update_id IS NULL THEN 'untouched'
        WHEN normalized_id IN (SELECT learner_id FROM {{staged_learners}}) THEN 'replaced'
        ELSE 'inserted'
    END AS change_kind,
    update_id
FROM (WITH raw_learners AS (FROM updated) FROM {{learner_dimension}}) rebuilt
LEFT JOIN updated ON normalized_id = rebuilt.learner_id AND update_id IS NOT NULL
