SELECT movie_id, title, year_start, year_end, if(isnan(rating), NULL, rating) AS rating, gross, runtime_min,
       if(year_start > 0, year_start // 10 * 10, 0) AS decade,
       coalesce(list(name ORDER BY name) FILTER (kind = 'genre'), []) AS genres,
       coalesce(list(name ORDER BY name) FILTER (kind = 'director'), []) AS directors,
       coalesce(list(name ORDER BY name) FILTER (kind = 'actor'), []) AS actors
FROM movie
LEFT JOIN (SELECT DISTINCT * FROM {{valid_links}}) USING (movie_id)
GROUP BY ALL
