SELECT labels.*, count(*) AS row_count, list_unique(list(learner_id))::BIGINT AS learner_count
FROM {{status_labels}} labels
JOIN {{progression_mart}} USING (monitor_status)
GROUP BY ALL
