SELECT
    cohort_year,
    competency_domain,
    quantile_cont(learner_avg_score_pct, 0.5) AS cohort_median_score_pct,
    count(learner_id) AS cohort_benchmark_learner_count
FROM {{pair_scores}}
WHERE valid_event_count > 1
GROUP BY ALL
