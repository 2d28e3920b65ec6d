SELECT name AS director_name, sum(gross)::DECIMAL(24, 2) AS total_gross
FROM {{fed_movies}}
JOIN {{fed_links}} USING (movie_key)
WHERE kind = 'director'
GROUP BY name
