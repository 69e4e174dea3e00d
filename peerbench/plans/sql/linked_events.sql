-- The results of cohort members in the academic year, once per link, whatever their score.
SELECT e.*, m.cohort_year, k.competency_domain
FROM {{staged_events}} e
JOIN {{cohort_members}} m USING (learner_id)
JOIN {{staged_links}} k USING (session_id)
WHERE e.assessment_date_quality = 'in_expected_window'
