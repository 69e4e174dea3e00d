WITH scenarios AS (
    SELECT
        unnest(['current', 'cap', 'extra_credit']) AS scenario,
        2 AS min_events,
        0.1::DOUBLE AS threshold
),
above AS (FROM {{linked_events}} WHERE score_quality_status = 'above_max_score'),
counted (scenario, learner_id, competency_domain, score_pct) AS (
    SELECT scenario, learner_id, competency_domain, score_pct FROM {{evidence}}, scenarios
    UNION ALL
    SELECT 'cap', learner_id, competency_domain, 1 FROM above
    UNION ALL
    SELECT 'extra_credit', learner_id, competency_domain, score_pct
    FROM above
    WHERE round(score_pct, 9) <= 1.1
)
SELECT *, count(*) AS pair_count
FROM (
    SELECT
        scenario AS policy,
        max(if(scenario = 'current', monitor_status, NULL))
            OVER (PARTITION BY learner_id, competency_domain) AS current_status,
        monitor_status AS policy_status
    FROM {{scenario_marts}}
)
WHERE policy <> 'current'
GROUP BY ALL
