SELECT
    * EXCLUDE (event_id, score_pct),
    count(score_pct) AS valid_event_count,
    favg(score_pct) AS learner_avg_score_pct
FROM {{evidence_scores}}
GROUP BY ALL
