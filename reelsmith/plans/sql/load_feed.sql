SELECT movie_key AS movie_id, title, year_start, year_end, rating, gross, runtime_min,
       count(*) FILTER (kind = 'genre') AS genre_count,
       count(*) FILTER (kind = 'director') AS director_count,
       count(*) FILTER (kind = 'actor') AS actor_count
FROM {{fed_movies}}
LEFT JOIN {{fed_links}} USING (movie_key)
GROUP BY ALL
