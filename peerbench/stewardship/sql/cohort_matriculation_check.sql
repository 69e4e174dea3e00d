WITH years AS (
    SELECT
        cohort_year,
        nullif(nullif(matriculation_year, 9999), 1900) AS matriculation_year,
        count(*) AS learner_count
    FROM {{learner_dimension}}
    WHERE learner_id IS NOT NULL AND cohort_year IS NOT NULL
    GROUP BY 1, 2
)
SELECT
    *,
    learner_count / sum(learner_count) OVER (PARTITION BY cohort_year) AS cohort_share,
    cohort_year::BIGINT - matriculation_year AS years_between,
    matriculation_year IS NOT NULL AND 1 = row_number() OVER (
        PARTITION BY cohort_year
        ORDER BY matriculation_year IS NULL, learner_count DESC, matriculation_year DESC
    ) AS is_usual
FROM years
