-- Compares every corrected event in the export with the same event after all corrections.
WITH corrected AS {{corrected_events}},
versions AS (
    SELECT
        moment,
        event_id,
        max(session_id) AS session_id,
        favg(score_pct) FILTER (score_quality_status = 'valid_numeric_in_range') AS score
    FROM (
        SELECT 'before' AS moment, * FROM {{staged_events}}
        UNION ALL
        SELECT 'after', *
        FROM (WITH raw_assessment_events AS (FROM corrected) FROM {{staged_events}})
    )
    SEMI JOIN assessment_corrections USING (event_id)
    GROUP BY 1, 2
)
SELECT
    if(a.moment IS NULL, b.session_id, a.session_id) AS session_id,
    count(*) FILTER (a.moment IS NOT NULL AND b.moment IS NOT NULL) AS regraded_events,
    count(*) FILTER (a.moment IS NULL) AS voided_events,
    count(*) FILTER (b.moment IS NULL) AS added_events,
    count(*) FILTER (round(a.score - b.score, 9) > 0) AS raised_scores,
    count(*) FILTER (round(a.score - b.score, 9) < 0) AS lowered_scores,
    favg(round(a.score - b.score, 9)) AS avg_score_change_pct
FROM (FROM versions WHERE moment = 'before') b
FULL JOIN (FROM versions WHERE moment = 'after') a USING (event_id)
GROUP BY 1
