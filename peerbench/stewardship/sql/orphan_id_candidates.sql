-- Compares every orphan with every roster id. `levenshtein` counts bytes, so this holds for ASCII.
WITH known AS (SELECT DISTINCT learner_id FROM {{staged_learners}}),
orphans AS (
    SELECT learner_id AS orphan_learner_id, count(*) AS event_count
    FROM {{staged_events}}
    ANTI JOIN known USING (learner_id)
    WHERE learner_id IS NOT NULL
    GROUP BY 1
),
matched AS (
    SELECT orphans.*, list_sort(list_distinct(list(learner_id))) AS candidate_ids
    FROM orphans
    LEFT JOIN known ON levenshtein(orphan_learner_id, learner_id) = 1
    GROUP BY ALL
)
SELECT *, if(len(candidate_ids) = 1, candidate_ids[1], NULL) AS suggested_learner_id FROM matched
