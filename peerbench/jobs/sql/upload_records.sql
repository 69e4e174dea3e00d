-- Every record of every upload whose quoting is sound, the header as number 0.
WITH files AS (FROM {{upload_files}} WHERE has_sound_quotes),
records AS (
    SELECT
        upload_id,
        record_number,
        [
            nullif(if(field[1] = '"', replace(field[2:-3], '""', '"'), field[:-2]), '')
            FOR field IN regexp_extract_all(line || ',', '("([^"]|"")*"|[^",][^,]*|),')
        ] AS fields
    FROM (
        SELECT
            upload_id,
            unnest(lines) AS line,
            (generate_subscripts(lines, 1) - 1)::INTEGER AS record_number
        FROM files
    )
)
SELECT
    records.*,
    heads.fields AS names,
    list_bool_and([
        len(list_filter(heads.fields, lambda name: name = wanted)) = 1
        FOR wanted IN [
            'event_id', 'learner_id', 'session_id', 'instrument', 'score', 'max_score',
            'assessment_date'
        ]
    ]) AS has_good_header,
    len(records.fields) = len(heads.fields) AS has_header_width
FROM records
JOIN (FROM records WHERE record_number = 0) heads USING (upload_id)
