WITH scenarios AS (
    SELECT last_day(first_day) AS scenario, 2 AS min_events, 0.1::DOUBLE AS threshold
    FROM generate_series(DATE '2024-08-01', DATE '2025-06-01', INTERVAL 1 MONTH) months (first_day)
),
counted AS (
    SELECT scenario, e.* FROM {{evidence}} e JOIN scenarios ON e.assessment_date <= scenario
)
SELECT *, count(*) AS pair_count
FROM (
    SELECT
        scenario AS month_end,
        competency_domain,
        lag(monitor_status) OVER (PARTITION BY learner_id, competency_domain ORDER BY scenario)
            AS previous_status,
        monitor_status
    FROM {{scenario_marts}}
)
GROUP BY ALL
