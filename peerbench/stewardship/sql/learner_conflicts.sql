WITH cells AS (
    SELECT
        learner_id,
        unnest(['first_name', 'last_name', 'email', 'cohort_year', 'matriculation_year', 'status'])
            AS field,
        unnest([
            nullif(lower(trim(first_name, {{padding}})), ''),
            nullif(lower(trim(last_name, {{padding}})), ''),
            nullif(lower(trim(email, {{padding}})), ''),
            cohort_year,
            matriculation_year::VARCHAR,
            status
        ]) AS value
    FROM {{staged_learners}}
    WHERE learner_id IS NOT NULL
)
SELECT
    learner_id,
    field,
    count(DISTINCT value) AS value_count,
    count(*) AS source_record_count,
    list_aggregate(list_sort(list_distinct(
        list(value) FILTER (field NOT IN ('first_name', 'last_name', 'email'))
    )), 'string_agg', '; ') AS values_seen
FROM cells
GROUP BY ALL
HAVING value_count > 1
