-- How each distinct raw assessment date is read.
WITH texts AS (
    SELECT
        assessment_date AS assessment_date_raw,
        trim(assessment_date, {{padding}}) AS text,
        count(*) AS event_count
    FROM raw_assessment_events
    GROUP BY ALL
),
attempts AS (
    SELECT
        *,
        try_strptime(regexp_extract(text, '^\d{4}-\d\d?-\d\d?$'), '%Y-%m-%d') AS iso,
        try_strptime(regexp_extract(text, '^\d\d?/\d\d?/\d{4}$'), '%m/%d/%Y') AS long_year,
        try_strptime(regexp_extract(text, '^\d\d?/\d\d?/\d\d$'), '%m/%d/%y') AS short_year,
        if(text LIKE '%0000%', NULL, least(iso, long_year, short_year))::DATE AS day
    FROM texts
)
SELECT
    assessment_date_raw,
    day AS assessment_date,
    CASE day
        WHEN iso THEN '%Y-%m-%d'
        WHEN long_year THEN '%m/%d/%Y'
        WHEN short_year THEN '%m/%d/%y'
        ELSE 'unparsed'
    END AS date_format,
    CASE day BETWEEN '2024-08-01' AND '2025-06-30'
        WHEN true THEN 'in_expected_window'
        WHEN false THEN 'outside_expected_window'
        ELSE 'unparsed'
    END AS assessment_date_quality,
    event_count
FROM attempts
