-- One mart per scenario. The including statement defines
--   scenarios (scenario, min_events, threshold) and
--   counted (scenario, learner_id, competency_domain, score_pct), the evidence of each.
WITH cells AS (FROM {{coverage_grid}}, scenarios),
averaged AS (
    SELECT cells.*, count(score_pct) AS n, favg(score_pct) AS average
    FROM cells
    LEFT JOIN counted USING (scenario, learner_id, competency_domain)
    GROUP BY ALL
),
compared AS (
    SELECT
        *,
        quantile_cont(if(n >= min_events, average, NULL), 0.5) OVER cohort AS middle,
        count(if(n >= min_events, 1, NULL)) OVER cohort AS peers,
        round(average - middle, 9) + 0.0 AS gap
    FROM averaged
    WINDOW cohort AS (PARTITION BY scenario, cohort_year, competency_domain)
)
SELECT
    scenario,
    learner_id,
    cohort_year,
    competency_domain,
    n AS valid_event_count,
    average AS learner_avg_score_pct,
    middle AS cohort_median_score_pct,
    nullif(peers, 0) AS cohort_benchmark_learner_count,
    gap AS gap_from_cohort_median_pct,
    CASE
        WHEN n < min_events THEN if(n = 0, 'not_scored', 'limited_evidence')
        WHEN peers < 3 THEN 'limited_benchmark'
        WHEN abs(gap) >= threshold THEN if(gap < 0, 'monitor', 'strength')
        ELSE 'on_track'
    END AS monitor_status
FROM compared
