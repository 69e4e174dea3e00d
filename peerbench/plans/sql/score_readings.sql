-- How each distinct raw score and maximum is read.
WITH texts AS (
    SELECT
        score AS score_raw,
        max_score AS max_score_raw,
        trim(coalesce(score, ''), {{padding}}) AS score_text,
        trim(coalesce(max_score, ''), {{padding}}) AS max_text,
        count(*) AS event_count
    FROM raw_assessment_events
    GROUP BY ALL
),
numbers AS (
    SELECT text, TRY_CAST(text AS DOUBLE) AS number
    FROM (SELECT score_text AS text FROM texts UNION SELECT max_text FROM texts)
    WHERE regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        AND isfinite(number)
)
SELECT
    score_raw,
    max_score_raw,
    s.number AS score_numeric,
    m.number AS max_score_numeric,
    if(m.number > 0, s.number / m.number, NULL) AS score_pct,
    CASE
        WHEN lower(score_text) IN ('p', 'f') THEN 'pass_fail'
        WHEN s.number IS NULL THEN if(score_text = '', 'missing_score', 'other_non_numeric_score')
        WHEN m.number IS NULL
            THEN if(max_text = '', 'numeric_score_missing_max', 'non_numeric_max_score')
        WHEN score_pct IS NULL THEN 'non_positive_max_score'
        WHEN s.number BETWEEN 0 AND m.number THEN 'valid_numeric_in_range'
        ELSE if(s.number < 0, 'negative_score', 'above_max_score')
    END AS score_quality_status,
    event_count
FROM texts
LEFT JOIN numbers s ON s.text = score_text
LEFT JOIN numbers m ON m.text = max_text
