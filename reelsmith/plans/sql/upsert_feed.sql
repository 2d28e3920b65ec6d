WITH merged AS MATERIALIZED {{merged_movies}}, names AS (
    SELECT merged.*, kind, name, true AS is_new FROM merged LEFT JOIN {{fed_links}} USING (movie_key)
    UNION ALL
    SELECT merged.*, kind, name, false FROM merged JOIN {{valid_links}} ON movie_id = stored_id
)
SELECT stored_id, action, title, year_start, year_end, rating, gross, runtime_min,
       count(DISTINCT name) FILTER (kind = 'genre') AS genre_count,
       count(DISTINCT name) FILTER (kind = 'director') AS director_count,
       count(DISTINCT name) FILTER (kind = 'actor') AS actor_count
FROM names
GROUP BY ALL
