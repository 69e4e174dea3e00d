-- The columns of the fact, in their published order.
SELECT
    event_id,
    learner_id,
    session_id,
    instrument,
    assessment_date,
    assessment_date_raw,
    assessment_date_quality,
    score_raw,
    max_score_raw,
    score_numeric,
    max_score_numeric,
    score_pct,
    score_quality_status,
    has_orphan_learner,
    has_orphan_session,
    competency_crosswalk_count,
    use_in_indicator
FROM {{flagged_events}}
