SELECT
    upload_id,
    uploaded_at,
    file_name,
    first_value(upload_id) OVER same_content AS first_upload_id,
    first_value(uploaded_at) OVER same_content AS first_uploaded_at
FROM assessment_uploads
WHERE content <> ''
WINDOW same_content AS (PARTITION BY content ORDER BY uploaded_at, upload_id)
QUALIFY upload_id <> first_upload_id
