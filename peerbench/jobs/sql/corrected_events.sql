-- The source events after all corrections, with the change that wrote each row.
WITH winners AS (
    SELECT DISTINCT ON (event_id) *
    FROM assessment_corrections
    WHERE event_id IS NOT NULL
    ORDER BY changed_at DESC, change_id DESC
)
SELECT * FROM raw_assessment_events ANTI JOIN winners USING (event_id)
UNION ALL BY NAME
SELECT * EXCLUDE (changed_at, is_void) FROM winners WHERE NOT is_void
