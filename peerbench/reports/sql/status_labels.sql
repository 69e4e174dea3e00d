-- Each status with its wording and its place in reports.
SELECT * FROM (VALUES
    ('strength', 'Strength', 1),
    ('on_track', 'On track', 2),
    ('monitor', 'Review suggested', 3),
    ('limited_evidence', 'Limited evidence', 4),
    ('not_scored', 'Not scored', 5),
    ('limited_benchmark', 'Limited benchmark', 6)
) statuses (monitor_status, status_label, display_order)
