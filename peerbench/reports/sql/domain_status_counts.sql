SELECT competency_domain, monitor_status, count(*) AS row_count
FROM {{progression_mart}}
GROUP BY ALL
