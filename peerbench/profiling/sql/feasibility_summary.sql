SELECT
    coalesce(sum(n), 0)::BIGINT AS valid_rows,
    count(DISTINCT learner_id) AS learners_with_evidence,
    count(*) FILTER (n >= 2) AS pairs_with_two_or_more,
    count(*) FILTER (n = 1) AS pairs_with_one
FROM (SELECT learner_id, competency_domain, count(*) AS n FROM {{feasible_rows}} GROUP BY ALL)
