SELECT
    learner_id,
    cohort_year,
    competency_domain,
    learner_avg_score_pct,
    count(*) OVER peers AS peer_count,
    rank() OVER (peers ORDER BY round(learner_avg_score_pct, 9) DESC) AS peer_rank,
    percent_rank() OVER (peers ORDER BY round(learner_avg_score_pct, 9)) AS percentile
FROM {{progression_mart}}
WHERE valid_event_count >= 2
WINDOW peers AS (PARTITION BY cohort_year, competency_domain)
QUALIFY peer_count >= 3
