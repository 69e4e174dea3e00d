SELECT
    coalesce(later.learner_id, earlier.learner_id) AS learner_id,
    coalesce(later.competency_domain, earlier.competency_domain) AS competency_domain,
    CASE
        WHEN earlier.monitor_status IS NULL THEN 'added'
        WHEN later.monitor_status IS NULL THEN 'removed'
        ELSE 'status_changed'
    END AS change_kind,
    earlier.cohort_year AS previous_cohort_year,
    later.cohort_year,
    earlier.monitor_status AS previous_status,
    later.monitor_status
FROM {{progression_mart}} earlier
FULL JOIN {{refreshed_mart}} later
    ON earlier.learner_id IS NOT DISTINCT FROM later.learner_id
    AND earlier.competency_domain IS NOT DISTINCT FROM later.competency_domain
WHERE earlier.monitor_status IS DISTINCT FROM later.monitor_status
