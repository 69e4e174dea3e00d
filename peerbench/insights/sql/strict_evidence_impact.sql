WITH scenarios AS (
    SELECT unnest(['current', 'strict']) AS scenario, 2 AS min_events, 0.1::DOUBLE AS threshold
),
counted AS (
    SELECT 'current' AS scenario, * FROM {{evidence}}
    UNION ALL
    SELECT DISTINCT 'strict', * FROM {{evidence}} SEMI JOIN {{staged_sessions}} USING (session_id)
),
marts AS {{scenario_marts}}
SELECT
    learner_id,
    cohort_year,
    competency_domain,
    a.monitor_status AS current_status,
    b.monitor_status AS strict_status,
    a.valid_event_count AS current_event_count,
    b.valid_event_count AS strict_event_count,
    a.gap_from_cohort_median_pct AS current_gap,
    b.gap_from_cohort_median_pct AS strict_gap
FROM marts a
JOIN marts b USING (learner_id, cohort_year, competency_domain)
WHERE a.scenario = 'current' AND b.scenario = 'strict' AND a.monitor_status <> b.monitor_status
