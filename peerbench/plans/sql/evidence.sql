SELECT * FROM {{linked_events}} WHERE score_quality_status = 'valid_numeric_in_range'
