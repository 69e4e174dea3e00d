SELECT
    row_number() OVER (ORDER BY competency_domain NULLS LAST)::INTEGER AS position,
    competency_domain,
    count(*) FILTER (monitor_status = 'strength') AS strength,
    count(*) FILTER (monitor_status = 'on_track') AS on_track,
    count(*) FILTER (monitor_status = 'monitor') AS monitor,
    count(*) FILTER (monitor_status = 'limited_evidence') AS limited_evidence,
    count(*) FILTER (monitor_status = 'not_scored') AS not_scored,
    count(*) FILTER (monitor_status = 'limited_benchmark') AS limited_benchmark
FROM {{progression_mart}}
GROUP BY competency_domain
