-- Flagged events with their coverage reason: the first of these labels that applies.
SELECT
    *,
    CASE
        WHEN use_in_indicator THEN 'Used in progression indicator'
        WHEN has_orphan_learner THEN 'Orphan learner reference'
        WHEN has_orphan_session THEN 'Orphan session reference'
        WHEN competency_crosswalk_count = 0 THEN 'No competency crosswalk'
        WHEN assessment_date_quality <> 'in_expected_window' THEN 'Outside expected date window'
        WHEN score_quality_status <> 'valid_numeric_in_range'
            THEN replace(score_quality_status, '_', ' ')
        ELSE 'Other not indicator-eligible event'
    END AS reason
FROM {{flagged_events}}
