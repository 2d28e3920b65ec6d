SELECT kind, movie_id, entity_id, name
FROM {{links}}
JOIN {{entities}} USING (kind, entity_id)
JOIN movie USING (movie_id)
