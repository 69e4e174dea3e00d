SELECT row_number() OVER (ORDER BY event_count DESC, reason)::INTEGER AS position, *
FROM (SELECT reason, count(*) AS event_count FROM {{explained_events}} GROUP BY ALL)
