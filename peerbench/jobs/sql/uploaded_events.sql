SELECT
    upload_id,
    record_number,
    fields[list_position(names, 'event_id')] AS event_id,
    fields[list_position(names, 'learner_id')] AS learner_id,
    fields[list_position(names, 'session_id')] AS session_id,
    fields[list_position(names, 'instrument')] AS instrument,
    fields[list_position(names, 'score')] AS score,
    fields[list_position(names, 'max_score')] AS max_score,
    fields[list_position(names, 'assessment_date')] AS assessment_date
FROM {{upload_records}}
WHERE record_number > 0 AND has_good_header AND has_header_width
