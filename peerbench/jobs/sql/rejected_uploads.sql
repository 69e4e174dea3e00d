-- The rejected files and records of one table of uploads.
WITH files AS {{upload_files}},
records AS {{upload_records}}
SELECT
    upload_id,
    file_name,
    NULL::INTEGER AS record_number,
    CASE
        WHEN NOT has_sound_quotes THEN 'broken_quoting'
        WHEN len(lines) = 0 THEN 'empty'
        ELSE 'bad_header'
    END AS reason,
    content AS raw_text
FROM files
WHERE upload_id NOT IN (SELECT upload_id FROM records WHERE has_good_header)
UNION ALL
SELECT upload_id, file_name, record_number, 'wrong_field_count', lines[record_number + 1]
FROM records
JOIN files USING (upload_id)
WHERE has_good_header AND NOT has_header_width
