SELECT
    learner_id,
    cohort_year,
    competency_domain,
    status_label AS status,
    valid_event_count AS valid_events,
    round(learner_avg_score_pct::DECIMAL(12, 9) * 100, 1) || '%' AS learner_avg,
    round(cohort_median_score_pct::DECIMAL(12, 9) * 100, 1) || '%' AS cohort_median,
    if(monitor_status = 'strength', '+', '')
        || round(gap_from_cohort_median_pct::DECIMAL(12, 9) * 100, 1) || ' pp' AS gap
FROM {{follow_up_list}}
JOIN {{status_labels}} USING (monitor_status)
