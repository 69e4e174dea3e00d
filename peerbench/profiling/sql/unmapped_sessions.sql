SELECT coalesce({{session_key}}, '') AS session_id FROM raw_curricular_experiences
EXCEPT
SELECT coalesce({{session_key}}, '') FROM raw_competency_crosswalk
