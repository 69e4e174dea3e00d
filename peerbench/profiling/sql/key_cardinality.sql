SELECT
    dataset,
    "rows",
    count(normalized_id) AS distinct_keys,
    count(*) FILTER (row_count > 1) AS repeated_keys
FROM {{dataset_inventory}}
LEFT JOIN {{key_counts}} USING (dataset)
GROUP BY ALL
