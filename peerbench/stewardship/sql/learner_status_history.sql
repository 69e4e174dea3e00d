WITH updates AS (FROM roster_updates),
spellings AS (SELECT learner_id AS spelling FROM updates),
states AS (
    (
        SELECT DISTINCT ON (k.learner_id, valid_from)
            k.learner_id,
            changed_at::DATE AS valid_from,
            status,
            regexp_extract_all(cohort, '20[0-9]{2}')[1] AS cohort_year,
            update_id
        FROM updates
        JOIN {{learner_keys}} k ON k.spelling = updates.learner_id
        ORDER BY changed_at DESC, update_id DESC
    )
    UNION ALL BY NAME
    SELECT learner_id, status, cohort_year FROM {{learner_dimension}}
),
starts AS (
    FROM states
    WHERE learner_id IS NOT NULL
    QUALIFY [status, cohort_year] IS DISTINCT FROM
        lag([status, cohort_year]) OVER (PARTITION BY learner_id ORDER BY valid_from NULLS FIRST)
)
SELECT
    learner_id,
    valid_from,
    lead(valid_from) OVER (PARTITION BY learner_id ORDER BY valid_from NULLS FIRST) AS valid_until,
    status,
    cohort_year,
    update_id
FROM starts
