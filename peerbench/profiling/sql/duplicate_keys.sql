SELECT * FROM {{entity_keys}} WHERE row_count > 1
