SELECT table_name, movie_id, entity_id FROM {{stored_rows}} ANTI JOIN pending_deletes USING (movie_id)
