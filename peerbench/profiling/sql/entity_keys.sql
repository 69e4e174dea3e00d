-- The ids of the roster and of the session list.
SELECT if(dataset = 'raw_learners', 'learner', 'session') AS entity, normalized_id, row_count
FROM {{key_counts}}
WHERE dataset IN ('raw_learners', 'raw_curricular_experiences')
