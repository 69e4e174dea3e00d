-- Each score class with its wording in the source profile.
SELECT * FROM (VALUES
    ('pass_fail', 'pass/fail score'),
    ('missing_score', 'missing score'),
    ('other_non_numeric_score', 'other non-numeric score'),
    ('numeric_score_missing_max', 'numeric score missing max_score'),
    ('non_numeric_max_score', 'non-numeric max_score'),
    ('non_positive_max_score', 'non-positive max_score'),
    ('negative_score', 'negative score'),
    ('above_max_score', 'score above max_score'),
    ('valid_numeric_in_range', 'valid numeric in range')
) classes (score_quality_status, profile_label)
