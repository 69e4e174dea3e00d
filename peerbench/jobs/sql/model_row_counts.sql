SELECT unnest([dataset, replace(dataset, 'raw_', 'stg_')]) AS table_name, "rows" AS row_count
FROM {{dataset_inventory}}
UNION ALL SELECT 'dim_learner', count(*) FROM {{learner_dimension}}
UNION ALL SELECT 'dim_session', count(*) FROM {{session_dimension}}
UNION ALL SELECT 'dim_competency', count(*) FROM {{competency_dimension}}
UNION ALL SELECT 'fact_assessment_event', count(*) FROM raw_assessment_events
UNION ALL SELECT 'mart_learner_competency_progression', count(*) FROM {{coverage_grid}}
