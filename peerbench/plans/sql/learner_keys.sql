-- The normalized id for each distinct value in `spellings`, which the including statement defines.
SELECT
    spelling,
    if(digits = '', nullif(compact, ''), 'LR' || repeat('0', 4 - length(number)) || number)
        AS learner_id
FROM (
    SELECT DISTINCT
        spelling,
        replace(upper(replace(trim(spelling, {{padding}}), 'ß', 'ss')), '-', '') AS compact,
        regexp_extract(compact, '^(?:LR)?([0-9]+)$', 1) AS digits,
        ltrim(digits, '0') AS number
    FROM spellings
)
