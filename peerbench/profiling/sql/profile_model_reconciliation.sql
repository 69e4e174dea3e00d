WITH events AS {{explained_events}}
SELECT
    profile_outcome,
    reason AS model_reason,
    count(*) AS event_count,
    (profile_outcome = 'kept') = (use_in_indicator IS TRUE) AS agrees
FROM {{screened_events}}
GROUP BY ALL
