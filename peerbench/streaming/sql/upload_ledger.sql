WITH accepted AS {{uploaded_events}},
files AS (
    SELECT upload_id, bool_and(has_good_header) AS is_loaded, max(record_number) AS data_records
    FROM {{upload_records}}
    GROUP BY 1
),
readings AS (WITH raw_assessment_events AS (FROM accepted) FROM {{score_readings}})
SELECT
    upload_id,
    file_name,
    CASE is_loaded WHEN true THEN 'loaded' WHEN false THEN 'bad_header' ELSE 'empty' END AS outcome,
    count(record_number) AS accepted_records,
    coalesce(max(data_records), 0) - count(record_number) AS rejected_records,
    count(*) FILTER (score_quality_status = 'valid_numeric_in_range') AS valid_score_records
FROM assessment_uploads
LEFT JOIN files USING (upload_id)
LEFT JOIN accepted USING (upload_id)
LEFT JOIN readings ON score_raw = score AND max_score_raw = max_score
GROUP BY ALL
