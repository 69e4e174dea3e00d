-- The roster after all updates, with each row's normalized id and the update that wrote it.
WITH both_tables AS (FROM raw_learners UNION ALL BY NAME SELECT DISTINCT * FROM roster_updates),
spellings AS (SELECT learner_id AS spelling FROM both_tables)
SELECT r.*, k.learner_id AS normalized_id
FROM both_tables r
JOIN {{learner_keys}} k ON k.spelling IS NOT DISTINCT FROM r.learner_id
WHERE r.update_id IS NULL OR k.learner_id IS NOT NULL
QUALIFY 1 = rank() OVER (
    PARTITION BY k.learner_id ORDER BY changed_at DESC NULLS LAST, update_id DESC
)
