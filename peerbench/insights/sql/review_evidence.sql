SELECT *, count(*) AS copies
FROM (SELECT learner_id, unnest(evidence, recursive := true) FROM {{learner_review_packets}})
GROUP BY ALL
