WITH valid AS (
    SELECT
        session_id,
        nullif(lower(trim(instrument, {{padding}})), '') AS kind,
        score_pct,
        max_score_numeric
    FROM {{staged_events}}
    WHERE score_quality_status = 'valid_numeric_in_range' AND session_id IS NOT NULL
)
SELECT
    session_id,
    kind AS instrument,
    count(*) AS event_count,
    favg(score_pct) AS avg_score_pct,
    quantile_cont(score_pct, 0.25) AS p25_score_pct,
    quantile_cont(score_pct, 0.5) AS median_score_pct,
    quantile_cont(score_pct, 0.75) AS p75_score_pct,
    last(max_score_numeric ORDER BY on_scale, max_score_numeric) AS usual_max_score,
    count(*) - max(on_scale) AS off_scale_count
FROM (
    SELECT *, count(*) OVER (PARTITION BY session_id, kind, max_score_numeric) AS on_scale
    FROM valid
)
GROUP BY 1, 2
