SELECT *, NULL::BIGINT AS insert_no FROM {{stored_rows}}
UNION ALL SELECT target_table, movie_id, title, entity_id, name, insert_no FROM pending_inserts
