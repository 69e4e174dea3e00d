SELECT
    row_number() OVER (
        ORDER BY monitor_status, gap_from_cohort_median_pct, learner_id, competency_domain
    ) AS position,
    * EXCLUDE (cohort_benchmark_learner_count)
FROM {{progression_mart}}
WHERE monitor_status = 'monitor' OR monitor_status = 'strength'
