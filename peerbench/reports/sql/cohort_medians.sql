SELECT
    cohort_year,
    count(learner_id) AS learner_domain_pairs,
    quantile_cont(learner_avg_score_pct, 0.5) AS median_score_pct
FROM {{progression_mart}}
WHERE valid_event_count > 1
GROUP BY ALL
