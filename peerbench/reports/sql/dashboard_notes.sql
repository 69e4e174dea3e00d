SELECT
    'score_quality' AS section,
    1 AS position,
    string_agg(
        format('{:,} {}', event_count, replace(score_quality_status, '_', ' ')), ', '
        ORDER BY counts.position
    ) AS note,
    NULL::VARCHAR AS count_text
FROM {{score_quality_counts}} counts
WHERE counts.position <= 4
HAVING count(*) > 0
UNION ALL
SELECT 'coverage', position, upper(reason[1]) || reason[2:], format('{:,}', event_count)
FROM {{coverage_reasons}}
WHERE position <= 6
