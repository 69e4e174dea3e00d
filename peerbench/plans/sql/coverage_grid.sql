SELECT learner_id, cohort_year, competency_domain FROM {{cohort_members}}, {{competency_dimension}}
