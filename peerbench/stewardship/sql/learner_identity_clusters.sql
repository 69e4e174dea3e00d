-- Walks outward from every id that is the smallest on all of its emails.
WITH RECURSIVE holders AS (
    SELECT DISTINCT
        learner_id,
        if(
            email LIKE '%@%',
            min(learner_id) OVER (PARTITION BY lower(trim(email, {{padding}}))),
            learner_id
        ) AS first_id
    FROM {{staged_learners}}
    WHERE learner_id IS NOT NULL
),
steps (here, there) AS (FROM holders UNION SELECT first_id, learner_id FROM holders),
reached (origin, learner_id) AS (
    SELECT learner_id, learner_id FROM holders GROUP BY 1 HAVING min(first_id) = learner_id
    UNION
    SELECT origin, there FROM reached JOIN steps ON here = learner_id WHERE there > origin
)
SELECT *, count(*) OVER (PARTITION BY person_id) AS cluster_size
FROM (SELECT learner_id, min(origin) AS person_id FROM reached GROUP BY 1)
