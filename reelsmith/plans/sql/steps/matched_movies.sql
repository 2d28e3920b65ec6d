SELECT fed.*, stored.movie_id AS stored_id
FROM {{fed_movies}} fed
LEFT JOIN (SELECT lower(title) AS folded, year_start, min(movie_id) AS movie_id FROM movie GROUP BY ALL) stored
       ON stored.folded = lower(fed.title) AND stored.year_start = fed.year_start
