SELECT genre_key, (row_number() OVER (
           PARTITION BY genre_key ORDER BY gross DESC NULLS LAST, title, year_start NULLS LAST, movie_id
       ))::INTEGER AS place,
       movie_id, title, year_start AS year_of_release, gross
FROM {{genre_movies}}
QUALIFY place <= 5
