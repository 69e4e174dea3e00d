WITH roster AS {{staged_learners}},
cells (field, value) AS (
    SELECT 'cohort', coalesce(cohort_year, '(missing)') FROM roster
    UNION ALL
    SELECT 'matriculation_year', coalesce(nullif(raw_matriculation_year, ''), '(missing)')
    FROM roster
    UNION ALL
    SELECT 'status', coalesce(status, '') FROM roster
    UNION ALL
    SELECT 'competency_domain', coalesce(competency_domain, '') FROM {{staged_links}}
)
SELECT *, row_number() OVER (PARTITION BY field ORDER BY row_count DESC, value)::INTEGER AS position
FROM (SELECT *, count(*) AS row_count FROM cells GROUP BY ALL)
