SELECT DISTINCT lower(name) AS genre_key, movie_id, title, year_start, rating, gross
FROM {{credited_movies}}
WHERE kind = 'genre'
