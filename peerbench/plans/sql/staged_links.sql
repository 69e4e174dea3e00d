WITH links AS (
    SELECT
        *,
        trim(regexp_replace(competency_domain, '[' || {{padding}} || ']+', ' ', 'g'), ' ') AS tidy
    FROM raw_competency_crosswalk
)
SELECT
    session_id AS raw_session_id,
    {{session_key}} AS session_id,
    competency_domain AS raw_competency_domain,
    coalesce(d.label, nullif(tidy, '')) AS competency_domain
FROM links
LEFT JOIN {{canonical_domains}} d ON upper(tidy) IN (upper(d.label), d.abbreviation)
