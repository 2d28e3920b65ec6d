WITH movies AS MATERIALIZED {{fed_movies}},
linked AS MATERIALIZED (SELECT * FROM movies JOIN {{fed_links}} USING (movie_key)),
reports (report, label, year_of_release, rating, amount) AS (
    SELECT 'quality_counts', 'distinct_titles', NULL::INTEGER, NULL::DOUBLE, count(*) FROM movies
    UNION ALL
    SELECT 'quality_counts', 'missing_titles', NULL, NULL, count(*) FROM movies WHERE title = ''
    UNION ALL
    SELECT 'quality_counts', 'genre_mappings', NULL, NULL, count(*) FROM linked WHERE kind = 'genre'
    UNION ALL
    SELECT 'unique_titles', 'unique_titles_count', NULL, NULL, count(DISTINCT title) FROM movies
    UNION ALL
    SELECT 'films_with_actor', title, year_start, rating, NULL
    FROM linked WHERE kind = 'actor' AND lower(name) = 'marwen quillory'
    UNION ALL
    SELECT 'director_total_gross', name, NULL, NULL, sum(gross) FROM linked WHERE kind = 'director' GROUP BY name
    UNION ALL (
        SELECT 'top_comedies_by_gross', title, year_start, rating, gross
        FROM linked WHERE kind = 'genre' AND lower(name) = 'comedy'
        ORDER BY gross DESC, title, year_start LIMIT 5
    )
    UNION ALL
    SELECT DISTINCT 'director_actor_films', title, year_start, rating, NULL
    FROM linked
    WHERE kind = 'director' AND lower(name) = 'oswick tarrowby'
      AND movie_key IN (SELECT movie_key FROM linked WHERE kind = 'actor' AND lower(name) = 'dovrin haskelmoor')
)
SELECT * REPLACE (amount::DECIMAL(24, 2) AS amount) FROM reports
