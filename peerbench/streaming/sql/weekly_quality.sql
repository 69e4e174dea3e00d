SELECT
    date_trunc('week', assessment_date)::DATE AS week_start,
    count(*) AS event_count,
    count(*) FILTER (use_in_indicator) AS eligible_events,
    count(*) FILTER (has_orphan_learner) AS orphan_learner_events,
    count(*) FILTER (has_orphan_session) AS orphan_session_events,
    count(*) FILTER (competency_crosswalk_count = 0) AS unmapped_events,
    count(*) FILTER (score_quality_status <> 'valid_numeric_in_range') AS invalid_score_events,
    favg(score_pct) FILTER (use_in_indicator) AS avg_score_pct
FROM {{event_fact}}
GROUP BY 1
