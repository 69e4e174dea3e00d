SELECT
    coalesce(email, '') AS email,
    count(*) AS row_count,
    count(DISTINCT coalesce(learner_id, '')) AS learner_id_count
FROM {{staged_learners}}
GROUP BY 1
HAVING count(*) > 1
