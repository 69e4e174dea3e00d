WITH sizes AS (FROM {{dataset_inventory}} JOIN {{key_cardinality}} USING (dataset, "rows")),
orphans AS {{orphan_keys}}
SELECT dataset, name AS metric, value FROM (UNPIVOT sizes ON COLUMNS(* EXCLUDE (dataset)))
UNION ALL SELECT 'raw_learners', 'repeated_emails', count(*) FROM {{duplicate_emails}}
UNION ALL
SELECT 'raw_curricular_experiences', 'unmapped_sessions', count(*) FROM {{unmapped_sessions}}
UNION ALL
SELECT 'raw_assessment_events', *
FROM (
    SELECT 'orphan_learner_ids', count(*) FROM orphans WHERE entity = 'learner'
    UNION ALL SELECT 'orphan_session_ids', count(*) FROM orphans WHERE entity = 'session'
    UNION ALL SELECT 'out_of_window_events', count(*) FROM {{out_of_window_events}}
    UNION ALL SELECT 'score_outliers', count(*) FROM {{score_outliers}}
    UNION ALL SELECT 'feasible_rows', count(*) FROM {{feasible_rows}}
)
