SELECT fed.movie_key, movie.movie_id AS stored_id,
       CASE WHEN movie.movie_id IS NULL THEN 'inserted' WHEN movie_key IS NULL THEN 'kept' ELSE 'updated' END AS action,
       if(action = 'inserted', fed.title, movie.title) AS title,
       if(action = 'inserted', fed.year_start, movie.year_start) AS year_start,
       if(action = 'inserted', fed.year_end, movie.year_end) AS year_end,
       if(action = 'kept', movie.rating, fed.rating) AS rating,
       if(action = 'kept', movie.gross, fed.gross) AS gross,
       if(action = 'kept', movie.runtime_min, fed.runtime_min) AS runtime_min
FROM {{matched_movies}} fed
FULL JOIN movie ON movie.movie_id = fed.stored_id
