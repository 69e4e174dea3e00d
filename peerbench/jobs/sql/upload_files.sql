-- Every upload with its records. If `has_sound_quotes` is false, they mean nothing.
WITH files AS (
    SELECT *, regexp_replace(content, '^\x{FEFF}', '') AS text
    FROM assessment_uploads
)
SELECT
    upload_id,
    file_name,
    content,
    regexp_full_match(text, '(?s)(("([^"]|"")*"|[^",\n][^,\n]*|)(,|\r?\n|$))*') AS has_sound_quotes,
    [
        regexp_replace(line, '\r?\n$', '')
        FOR line IN regexp_extract_all(
            text, '(("([^"]|"")*"|[^",\n][^,\n]*|),)*("([^"]|"")*"|[^",\n][^,\n]*|)(\r?\n|$)'
        )
        IF line NOT IN ('', chr(10), chr(13) || chr(10))
    ] AS lines
FROM files
