SELECT kind, entity_id, name, movie.* FROM {{valid_links}} JOIN movie USING (movie_id)
