SELECT * FROM {{event_key_counts}} ANTI JOIN {{entity_keys}} USING (entity, normalized_id)
