SELECT title, year_start AS year_of_release, rating, gross
FROM {{credited_movies}}
WHERE kind = 'genre' AND lower(name) = 'comedy'
ORDER BY gross DESC NULLS LAST, title, year_start NULLS LAST, movie_id
LIMIT 5
