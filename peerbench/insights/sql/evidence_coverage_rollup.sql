SELECT
    ['cohort_domain', 'cohort', 'domain', 'all'][1 + grouping(cohort_year, competency_domain)]
        AS level,
    cohort_year,
    competency_domain,
    count(*) AS pair_count,
    count(learner_avg_score_pct) AS scored_pairs,
    count(*) FILTER (monitor_status IN ('monitor', 'on_track', 'strength')) AS interpreted_pairs,
    interpreted_pairs / pair_count AS interpreted_share,
    sum(valid_event_count)::BIGINT AS evidence_rows,
    count(DISTINCT learner_id) FILTER (monitor_status = 'monitor') AS monitor_learners
FROM {{progression_mart}}
GROUP BY CUBE (cohort_year, competency_domain)
HAVING count(*) > 0
