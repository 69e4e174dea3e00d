WITH declared AS (
    SELECT
        table_name,
        unnest(names) AS column_name,
        generate_subscripts(names, 1)::INTEGER AS position
    FROM (VALUES
        ('raw_learners', [
            'learner_id', 'first_name', 'last_name', 'cohort', 'matriculation_year', 'email',
            'status'
        ]),
        ('raw_curricular_experiences', [
            'session_id', 'session_title', 'block', 'delivery_date', 'modality'
        ]),
        ('raw_competency_crosswalk', ['session_id', 'competency_domain']),
        ('raw_assessment_events', [
            'event_id', 'learner_id', 'session_id', 'instrument', 'score', 'max_score',
            'assessment_date'
        ])
    ) sources (table_name, names)
),
records (table_name, fields) AS (
    SELECT 'raw_learners', [*COLUMNS(*)] FROM raw_learners
    UNION ALL SELECT 'raw_curricular_experiences', [*COLUMNS(*)] FROM raw_curricular_experiences
    UNION ALL SELECT 'raw_competency_crosswalk', [*COLUMNS(*)] FROM raw_competency_crosswalk
    UNION ALL SELECT 'raw_assessment_events', [*COLUMNS(*)] FROM raw_assessment_events
),
cells AS (
    SELECT table_name, generate_subscripts(fields, 1) AS position, unnest(fields) AS value, 1 AS one
    FROM records
)
SELECT
    declared.*,
    count(one) AS row_count,
    count(one) - count(nullif(value, '')) AS null_count,
    count(DISTINCT nullif(value, '')) AS distinct_count,
    coalesce(sum(length(value)), 0)::BIGINT AS char_count
FROM declared
LEFT JOIN cells USING (table_name, position)
GROUP BY ALL
