SELECT
    CASE grouping(block, modality) WHEN 0 THEN 'block_modality' WHEN 1 THEN 'block' ELSE 'all' END
        AS level,
    block,
    modality,
    count(*) AS event_count,
    count(DISTINCT session_id) AS session_count,
    count(DISTINCT learner_id) AS learner_count,
    favg(score_pct) AS avg_score_pct,
    quantile_cont(score_pct, 0.5) AS median_score_pct
FROM {{event_fact}}
JOIN {{session_dimension}} USING (session_id)
WHERE use_in_indicator
GROUP BY ROLLUP (block, modality)
HAVING count(*) > 0
