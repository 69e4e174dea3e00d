WITH dated AS (
    SELECT *, max(assessment_date) OVER (PARTITION BY learner_id, competency_domain) AS last_day
    FROM {{evidence}}
),
trends AS (
    SELECT
        learner_id,
        competency_domain,
        count(*) AS valid_event_count,
        min(assessment_date) AS first_date,
        max(assessment_date) AS last_date,
        round(30 * regr_slope(score_pct, assessment_date - last_day), 9) + 0.0 AS slope_per_30_days,
        favg(score_pct) FILTER (assessment_date = last_day) AS latest_score_pct
    FROM dated
    GROUP BY ALL
    HAVING count(DISTINCT assessment_date) >= 3
)
SELECT trends.*, monitor_status
FROM trends
JOIN {{progression_mart}} USING (learner_id, competency_domain)
