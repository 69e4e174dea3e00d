SELECT
    event_id,
    count(*) AS row_count,
    count(DISTINCT [
        raw_learner_id, raw_session_id, instrument, score_raw, max_score_raw, assessment_date_raw
    ]) AS version_count,
    if(version_count = 1, 'exact_copy', 'conflict') AS kind,
    count(*) FILTER (use_in_indicator) AS eligible_rows,
    min(score_pct) FILTER (use_in_indicator) AS min_score_pct,
    max(score_pct) FILTER (use_in_indicator) AS max_score_pct
FROM {{flagged_events}}
WHERE event_id IS NOT NULL
GROUP BY event_id
HAVING count(*) > 1
