SELECT
    session_id,
    delivery_date,
    count(*) AS event_count,
    count(*) FILTER (assessment_date < delivery_date) AS early_events,
    count(*) FILTER (assessment_date > delivery_date + 30) AS late_events,
    min(assessment_date - delivery_date)::INTEGER AS min_days_after,
    max(assessment_date - delivery_date)::INTEGER AS max_days_after
FROM {{staged_events}}
JOIN {{session_dimension}} USING (session_id)
WHERE assessment_date_quality = 'in_expected_window'
GROUP BY ALL
HAVING early_events > 0 OR late_events > 0
