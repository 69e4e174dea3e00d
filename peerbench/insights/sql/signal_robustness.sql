WITH ordered AS (
    SELECT
        learner_id,
        cohort_year,
        competency_domain,
        monitor_status,
        valid_event_count,
        gap_from_cohort_median_pct,
        cohort_median_score_pct AS middle,
        list(score_pct ORDER BY if(monitor_status = 'monitor', score_pct, -score_pct)) AS scores
    FROM {{follow_up_list}}
    JOIN {{evidence_scores}} USING (learner_id, cohort_year, competency_domain)
    GROUP BY ALL
)
SELECT
    * EXCLUDE (middle, scores),
    scores[1] AS extreme_score_pct,
    round(list_avg(scores[2:]) - middle, 9) + 0.0 AS gap_without_extreme,
    gap_without_extreme * sign(gap_from_cohort_median_pct) >= 0.1 AS still_holds
FROM ordered
