-- The rows of `events`, which the including statement defines, with the first-pass verdict.
WITH enrolment AS (
    SELECT
        coalesce(learner_id, '') AS profile_id,
        bool_or(status = 'Active') AS was_active,
        max(cohort_year) AS cohort_year
    FROM {{staged_learners}}
    GROUP BY 1
)
SELECT
    events.*,
    cohort_year,
    CASE
        WHEN profile_id IS NULL THEN 'orphan learner'
        WHEN was_active IS NOT TRUE THEN 'non-active learner'
        WHEN coalesce(session_id, '') NOT IN (SELECT coalesce(session_id, '') FROM {{staged_links}})
            THEN 'no competency crosswalk'
        WHEN score_quality_status <> 'valid_numeric_in_range' THEN 'not valid numeric in [0, max]'
        WHEN cohort_year IS NULL THEN 'missing cohort'
        ELSE 'kept'
    END AS profile_outcome
FROM events
LEFT JOIN enrolment ON profile_id = coalesce(learner_id, '')
