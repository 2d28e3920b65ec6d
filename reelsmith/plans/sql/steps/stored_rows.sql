-- The rows of all seven tables in the shape of pending rows.
SELECT 'movie' AS table_name, movie_id, title, NULL::VARCHAR AS entity_id, NULL::VARCHAR AS name FROM movie
UNION ALL SELECT kind, NULL, NULL, entity_id, name FROM {{entities}}
UNION ALL SELECT 'movie_' || kind, movie_id, NULL, entity_id, NULL FROM {{links}}
