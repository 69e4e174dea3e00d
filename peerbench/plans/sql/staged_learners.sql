WITH spellings AS (SELECT learner_id AS spelling FROM raw_learners),
roster AS (
    SELECT *, trim(matriculation_year, {{padding}}) AS entered FROM raw_learners
)
SELECT
    r.learner_id AS raw_learner_id,
    k.learner_id,
    r.first_name,
    r.last_name,
    r.cohort AS raw_cohort,
    regexp_extract_all(r.cohort, '20[0-9]{2}')[1] AS cohort_year,
    r.matriculation_year AS raw_matriculation_year,
    TRY_CAST(regexp_extract(r.entered, '^[+-]?[0-9]+$') AS INTEGER) AS matriculation_year,
    CASE coalesce(r.matriculation_year, '')
        WHEN '' THEN 'missing'
        WHEN '9999' THEN 'likely_null_sentinel'
        WHEN '1900' THEN 'suspicious_value'
        ELSE 'provided'
    END AS matriculation_year_quality,
    r.email,
    r.status
FROM roster r
JOIN {{learner_keys}} k ON k.spelling IS NOT DISTINCT FROM r.learner_id
