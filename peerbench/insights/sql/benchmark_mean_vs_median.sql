WITH peers AS (
    SELECT
        *,
        favg(learner_avg_score_pct) OVER (PARTITION BY cohort_year, competency_domain) AS mean,
        gap_from_cohort_median_pct AS from_median,
        round(learner_avg_score_pct - mean, 9) AS from_mean
    FROM {{progression_mart}}
    WHERE valid_event_count >= 2
)
SELECT
    cohort_year,
    competency_domain,
    count(*) AS peer_count,
    max(cohort_median_score_pct) AS median_score_pct,
    max(mean) AS mean_score_pct,
    count(*) FILTER (from_median <= -0.1) AS monitor_by_median,
    count(*) FILTER (from_mean <= -0.1) AS monitor_by_mean,
    count(*) FILTER (from_median >= 0.1) AS strength_by_median,
    count(*) FILTER (from_mean >= 0.1) AS strength_by_mean,
    count(*) FILTER (
        (from_median <= -0.1, from_median >= 0.1) <> (from_mean <= -0.1, from_mean >= 0.1)
    ) AS changed_pairs
FROM peers
GROUP BY ALL
HAVING count(*) >= 3
