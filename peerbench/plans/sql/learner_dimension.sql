WITH learners AS (
    SELECT
        learner_id,
        max(cohort_year) AS cohort_year,
        max(matriculation_year) AS matriculation_year,
        max(matriculation_year_quality) AS matriculation_year_quality,
        max(status) AS status,
        count(*) AS source_record_count,
        list_sort(list_distinct(list(raw_learner_id))) AS ids,
        list_sort(list_distinct(list(raw_cohort))) AS cohorts
    FROM {{staged_learners}}
    GROUP BY learner_id
)
SELECT
    * EXCLUDE (ids, cohorts),
    source_record_count > 1 AS has_likely_dup_source_records,
    cohort_year IS NULL AS has_missing_cohort,
    list_aggregate(ids, 'string_agg', '; ') AS raw_learner_ids_seen,
    list_aggregate(cohorts, 'string_agg', '; ') AS raw_cohorts_seen
FROM learners
