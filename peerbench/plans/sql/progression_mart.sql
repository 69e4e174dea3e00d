WITH scenarios AS (SELECT 'current' AS scenario, 2 AS min_events, 0.1::DOUBLE AS threshold),
counted AS (SELECT 'current' AS scenario, * FROM {{evidence}})
SELECT * EXCLUDE (scenario) FROM {{scenario_marts}}
