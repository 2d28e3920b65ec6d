SELECT actor_id, name, count(movie_id) AS movie_count,
       min(year_start) FILTER (year_start > 0) AS first_year, max(year_start) FILTER (year_start > 0) AS last_year,
       avg(rating) FILTER (NOT isnan(rating)) AS mean_rating, sum(gross)::DECIMAL(24, 2) AS total_gross,
       first(title ORDER BY rating DESC, title) FILTER (NOT isnan(rating)) AS best_title
FROM actor
LEFT JOIN (SELECT * FROM movie_actor JOIN movie USING (movie_id)) USING (actor_id)
GROUP BY actor_id, name
