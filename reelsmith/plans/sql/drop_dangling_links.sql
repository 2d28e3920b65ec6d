SELECT kind, movie_id, entity_id,
       CASE WHEN title IS NULL AND name IS NULL THEN 'both' WHEN title IS NULL THEN 'movie' ELSE 'entity' END AS lacks
FROM {{links}}
LEFT JOIN {{entities}} USING (kind, entity_id)
LEFT JOIN movie USING (movie_id)
WHERE title IS NULL OR name IS NULL
