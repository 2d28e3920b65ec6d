SELECT movie_id, entity_id AS actor_id,
       count(*) OVER (PARTITION BY entity_id) AS movies, count(*) OVER (PARTITION BY movie_id) AS actors
FROM {{valid_links}}
WHERE kind = 'actor'
