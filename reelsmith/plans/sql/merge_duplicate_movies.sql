WITH members AS (
    SELECT movie_id AS member_id, first(movie_id) OVER w AS kept_id, first(title) OVER w AS title, year_start,
           first(year_end) OVER w AS year_end, last(rating) OVER w AS rating, last(gross) OVER w AS gross,
           last(runtime_min) OVER w AS runtime_min, count(*) OVER w AS merged_count
    FROM movie
    WINDOW w AS (
        PARTITION BY lower(title), year_start, if(year_start IS NULL, movie_id, '')
        ORDER BY created_at NULLS FIRST, movie_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
    )
)
SELECT kept_id AS movie_id, title, year_start, year_end, rating, gross, runtime_min, merged_count,
       count(DISTINCT entity_id) FILTER (kind = 'genre') AS genre_count,
       count(DISTINCT entity_id) FILTER (kind = 'director') AS director_count,
       count(DISTINCT entity_id) FILTER (kind = 'actor') AS actor_count
FROM members
LEFT JOIN {{links}} l ON l.movie_id = member_id
GROUP BY ALL
