WITH listed AS {{session_dimension}},
events AS (
    SELECT
        *,
        score_quality_status = 'valid_numeric_in_range'
            AND assessment_date_quality = 'in_expected_window'
            AND learner_id IN (SELECT learner_id FROM {{cohort_members}}) AS is_recoverable
    FROM {{staged_events}}
),
unmapped AS (
    SELECT session_id FROM listed
    UNION SELECT session_id FROM events WHERE session_id IS NOT NULL
    EXCEPT SELECT session_id FROM {{staged_links}}
),
backlog AS (
    SELECT
        session_id,
        session_id IN (SELECT session_id FROM listed) AS is_listed,
        count(score_quality_status) AS event_count,
        count(*) FILTER (score_quality_status = 'pass_fail') AS pass_fail_events,
        count(*) FILTER (is_recoverable) AS recoverable_events,
        count(DISTINCT learner_id) FILTER (is_recoverable) AS recoverable_learners
    FROM unmapped
    LEFT JOIN events USING (session_id)
    GROUP BY session_id
)
SELECT row_number() OVER (ORDER BY recoverable_events DESC, session_id) AS position, * FROM backlog
