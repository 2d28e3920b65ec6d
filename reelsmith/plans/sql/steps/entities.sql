SELECT 'genre' AS kind, genre_id AS entity_id, name FROM genre
UNION ALL SELECT 'director', director_id, name FROM director
UNION ALL SELECT 'actor', actor_id, name FROM actor
