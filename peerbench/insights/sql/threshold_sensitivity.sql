WITH settings AS (
    SELECT *, unnest([2, 3, 5]) AS min_events
    FROM (SELECT unnest([5, 10, 15, 20]) AS threshold_points)
),
scenarios AS (
    SELECT
        threshold_points || '/' || min_events AS scenario,
        *,
        threshold_points / 100 AS threshold
    FROM settings
),
counted AS (SELECT scenario, e.* FROM {{evidence}} e, scenarios),
marts AS (
    SELECT
        *,
        max(if(scenario = '10/2', monitor_status, NULL))
            OVER (PARTITION BY learner_id, competency_domain) AS usual_status
    FROM {{scenario_marts}}
)
SELECT
    threshold_points,
    min_events,
    count(*) FILTER (monitor_status = 'monitor') AS monitor_pairs,
    count(*) FILTER (monitor_status = 'strength') AS strength_pairs,
    count(*) FILTER (monitor_status = 'on_track') AS on_track_pairs,
    count(*) FILTER (monitor_status = 'limited_evidence') AS limited_evidence_pairs,
    count(*) FILTER (monitor_status = 'limited_benchmark') AS limited_benchmark_pairs,
    count(DISTINCT learner_id) FILTER (monitor_status = 'monitor') AS monitor_learners,
    count(*) FILTER (monitor_status <> usual_status) AS changed_pairs
FROM scenarios
LEFT JOIN marts USING (scenario)
GROUP BY ALL
