SELECT row_number() OVER (ORDER BY event_count DESC, score_quality_status)::INTEGER AS position, *
FROM (
    SELECT score_quality_status, profile_label, sum(event_count)::BIGINT AS event_count
    FROM {{score_readings}}
    JOIN {{score_class_labels}} USING (score_quality_status)
    GROUP BY ALL
)
