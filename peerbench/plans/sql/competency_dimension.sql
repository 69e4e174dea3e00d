SELECT competency_domain, count(*) AS crosswalk_row_count FROM {{staged_links}} GROUP BY ALL
