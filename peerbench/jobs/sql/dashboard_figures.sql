WITH kpis AS {{headline_kpis}},
figures (section, item, detail, value) AS (
    SELECT 'kpi', name, NULL, value::DOUBLE FROM (UNPIVOT kpis ON COLUMNS(*))
    UNION ALL
    SELECT
        'status', monitor_status, unnest(['pairs', 'learners']), unnest([row_count, learner_count])
    FROM {{status_distribution}}
    UNION ALL
    SELECT 'domain', * FROM {{domain_status_counts}}
    UNION ALL
    SELECT
        'follow_up', unnest(['monitor', 'strength']), NULL, unnest([monitor_pairs, strength_pairs])
    FROM kpis
    UNION ALL
    SELECT 'quality', score_quality_status, NULL, event_count FROM {{score_quality_counts}}
    UNION ALL
    SELECT 'coverage', reason, NULL, event_count FROM {{coverage_reasons}}
    UNION ALL
    SELECT
        'cohort',
        cohort_year,
        unnest(['pairs', 'median']),
        unnest([learner_domain_pairs, median_score_pct])
    FROM {{cohort_medians}}
)
SELECT * FROM figures
