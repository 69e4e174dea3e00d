WITH mart AS {{progression_mart}},
signals AS (
    SELECT
        learner_id,
        cohort_year,
        list(competency_domain ORDER BY gap_from_cohort_median_pct, competency_domain)
            FILTER (monitor_status = 'monitor') AS monitor_domains,
        min(gap_from_cohort_median_pct) FILTER (monitor_status = 'monitor') AS worst_gap,
        coalesce(list_sort(list(competency_domain) FILTER (monitor_status = 'strength')), [])
            AS strength_domains
    FROM mart
    GROUP BY ALL
),
grounds AS (
    SELECT
        learner_id,
        list(
            struct_pack(
                competency_domain, assessment_date, event_id, session_id, score_raw, max_score_raw
            )
            ORDER BY
                competency_domain,
                assessment_date,
                event_id NULLS FIRST,
                session_id,
                score_raw,
                max_score_raw
        ) AS evidence
    FROM {{evidence}}
    SEMI JOIN (FROM mart WHERE monitor_status = 'monitor') USING (learner_id, competency_domain)
    GROUP BY learner_id
)
SELECT * FROM signals JOIN grounds USING (learner_id)
