SELECT DISTINCT ON (event_id)
    event_id,
    count(*) OVER so_far AS change_count,
    min(changed_at) OVER so_far AS first_changed_at,
    changed_at AS last_changed_at,
    change_id,
    is_void,
    score AS score_raw,
    lag(score) OVER so_far AS previous_score_raw
FROM (SELECT DISTINCT * FROM assessment_corrections WHERE event_id IS NOT NULL)
WINDOW so_far AS (PARTITION BY event_id ORDER BY changed_at, change_id)
ORDER BY changed_at DESC, change_id DESC
