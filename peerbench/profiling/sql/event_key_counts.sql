-- The exact number of results of every learner id and every session id.
SELECT entity, normalized_id, count(*) AS event_count
FROM (
    SELECT
        unnest(['learner', 'session']) AS entity,
        unnest([coalesce(learner_id, ''), coalesce(session_id, '')]) AS normalized_id
    FROM {{staged_events}}
)
GROUP BY ALL
