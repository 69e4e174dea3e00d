SELECT learner_id, cohort_year, competency_domain, event_id, score_pct FROM {{evidence}}
