WITH marks AS (
    SELECT learner_id, cohort_year, assessment_date, upper(trim(score_raw, {{padding}})) AS mark
    FROM {{staged_events}}
    JOIN {{learner_dimension}} USING (learner_id)
    WHERE score_quality_status = 'pass_fail'
        AND assessment_date_quality = 'in_expected_window'
        AND status = 'Active'
),
signals AS (FROM {{progression_mart}} WHERE monitor_status = 'monitor')
SELECT
    learner_id,
    cohort_year,
    count(*) FILTER (mark = 'P') AS pass_count,
    count(*) FILTER (mark = 'F') AS fail_count,
    max(assessment_date) AS latest_date,
    first(mark ORDER BY assessment_date DESC, mark) AS latest_result,
    (SELECT count(*) FROM signals WHERE signals.learner_id = marks.learner_id) AS monitor_pairs
FROM marks
GROUP BY 1, 2
