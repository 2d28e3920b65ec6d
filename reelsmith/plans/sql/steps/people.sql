SELECT movie_id, kind || ':' || entity_id AS person, count(*) OVER (PARTITION BY movie_id) AS size
FROM {{valid_links}}
WHERE kind <> 'genre'
