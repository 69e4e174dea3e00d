WITH listed AS (
    SELECT
        *,
        count(*) OVER same_id AS copies,
        list_sort(list_distinct(list(session_title) OVER same_id)) AS titles,
        list_sort(list_distinct(list(delivery_date::VARCHAR) OVER same_id)) AS dates
    FROM {{staged_sessions}}
    WHERE session_id IS NOT NULL
    WINDOW same_id AS (PARTITION BY session_id)
)
SELECT DISTINCT ON (session_id)
    session_id,
    session_title,
    block,
    delivery_date,
    modality,
    copies AS source_record_count,
    copies > 1 AS has_likely_dup_source_records,
    greatest(len(titles), len(dates)) > 1 AS has_metadata_conflict,
    list_aggregate(titles, 'string_agg', '; ') AS raw_session_titles_seen,
    list_aggregate(dates, 'string_agg', '; ') AS raw_delivery_dates_seen
FROM listed
ORDER BY
    delivery_date DESC NULLS LAST,
    session_title DESC NULLS LAST,
    block DESC NULLS LAST,
    modality DESC NULLS LAST
