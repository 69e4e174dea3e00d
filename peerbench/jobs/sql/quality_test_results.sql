WITH events AS {{flagged_events}},
sessions AS {{session_dimension}},
tests (test_name, checked_rows, failed_rows) AS (
    SELECT 'orphan_learners', count(*), count(*) FILTER (has_orphan_learner) FROM events
    UNION ALL
    SELECT 'out_of_range_scores', count(*), (SELECT count(*) FROM {{score_outliers}}) FROM events
    UNION ALL
    SELECT 'missing_crosswalks', count(*), count(unmapped.session_id)
    FROM sessions
    LEFT JOIN {{unmapped_sessions}} unmapped ON unmapped.session_id = sessions.session_id
    UNION ALL
    SELECT 'duplicate_session_metadata', count(*), count(*) FILTER (has_metadata_conflict)
    FROM sessions
)
SELECT *, failed_rows / nullif(checked_rows, 0) AS failed_share, failed_rows = 0 AS passed
FROM tests
