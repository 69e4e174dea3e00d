SELECT 'table' AS section, table_name AS item, row_count AS total FROM {{model_row_counts}}
UNION ALL SELECT 'coverage', reason, event_count FROM {{coverage_reasons}}
UNION ALL SELECT 'status', monitor_status, count(*) FROM {{progression_mart}} GROUP BY ALL
