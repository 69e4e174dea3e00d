SELECT
    coalesce(date_format, 'all') AS date_format,
    coalesce(sum(event_count), 0)::BIGINT AS event_count,
    min(assessment_date) AS first_date,
    max(assessment_date) AS last_date
FROM {{date_readings}} readings
GROUP BY ROLLUP (readings.date_format)
