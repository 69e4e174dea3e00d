WITH events AS {{staged_events}}
SELECT row_number() OVER (ORDER BY event_count DESC, reason)::INTEGER AS position, *
FROM (SELECT profile_outcome AS reason, count(*) AS event_count FROM {{screened_events}} GROUP BY 1)
WHERE reason <> 'kept'
