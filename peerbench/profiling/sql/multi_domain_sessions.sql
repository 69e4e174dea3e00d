SELECT
    coalesce(session_id, '') AS session_id,
    count(*) AS link_count,
    count(DISTINCT coalesce(competency_domain, '')) AS domain_count
FROM {{staged_links}}
GROUP BY 1
HAVING count(*) > 1
