-- Staged events with the fact's flags.
WITH learners AS {{learner_dimension}},
sessions AS {{staged_sessions}},
links AS {{staged_links}}
SELECT
    e.*,
    NOT EXISTS (FROM learners l WHERE l.learner_id = e.learner_id) AS has_orphan_learner,
    NOT EXISTS (FROM sessions s WHERE s.session_id = e.session_id) AS has_orphan_session,
    (SELECT count(*) FROM links k WHERE k.session_id = e.session_id) AS competency_crosswalk_count,
    if(
        (e.score_quality_status, e.assessment_date_quality)
            = ('valid_numeric_in_range', 'in_expected_window')
            AND e.session_id IN (SELECT session_id FROM links)
            AND e.learner_id IN (SELECT learner_id FROM learners WHERE NOT has_missing_cohort),
        (SELECT status = 'Active' FROM learners l WHERE l.learner_id = e.learner_id),
        false
    ) AS use_in_indicator
FROM {{staged_events}} e
