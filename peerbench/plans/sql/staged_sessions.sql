SELECT
    session_id AS raw_session_id,
    {{session_key}} AS session_id,
    session_title,
    block,
    strptime(nullif(trim(delivery_date, {{padding}}), ''), '%Y-%m-%d')::DATE AS delivery_date,
    modality
FROM raw_curricular_experiences
