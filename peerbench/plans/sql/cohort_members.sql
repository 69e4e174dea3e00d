SELECT learner_id, cohort_year
FROM {{learner_dimension}}
WHERE status = 'Active' AND NOT has_missing_cohort
