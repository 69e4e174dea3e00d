SELECT
    unnest(['absent', 'present', 'interrupted']) AS scenario,
    *,
    unnest([true, false, true]) AS built
FROM {{model_row_counts}}
