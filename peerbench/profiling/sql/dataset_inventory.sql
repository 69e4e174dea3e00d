SELECT 'raw_learners' AS dataset, count(*) AS "rows", 7 AS "columns" FROM raw_learners
UNION ALL SELECT 'raw_curricular_experiences', count(*), 5 FROM raw_curricular_experiences
UNION ALL SELECT 'raw_competency_crosswalk', count(*), 2 FROM raw_competency_crosswalk
UNION ALL SELECT 'raw_assessment_events', count(*), 7 FROM raw_assessment_events
