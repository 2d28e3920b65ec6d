WITH g AS {{genre_movies}}, placed (grain, genre_key, release_year, gross, rating) AS (
    SELECT 'genre_year', genre_key, coalesce(year_start, 0), gross, rating FROM g
    UNION ALL SELECT 'genre', genre_key, NULL, gross, rating FROM g
    UNION ALL SELECT 'year', NULL, coalesce(year_start, 0), gross, rating FROM movie
    UNION ALL SELECT 'all', NULL, NULL, gross, rating FROM movie
)
SELECT grain, genre_key, release_year, count(*) AS movie_count, sum(gross)::DECIMAL(24, 2) AS total_gross,
       avg(rating) FILTER (NOT isnan(rating)) AS mean_rating
FROM placed
GROUP BY ALL
