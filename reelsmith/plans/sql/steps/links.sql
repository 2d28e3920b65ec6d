SELECT 'genre' AS kind, movie_id, genre_id AS entity_id FROM movie_genre
UNION ALL SELECT 'director', movie_id, director_id FROM movie_director
UNION ALL SELECT 'actor', movie_id, actor_id FROM movie_actor
