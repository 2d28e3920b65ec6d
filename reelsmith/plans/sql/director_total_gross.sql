SELECT name AS director_name, sum(gross)::DECIMAL(24, 2) AS total_gross
FROM {{credited_movies}}
WHERE kind = 'director'
GROUP BY name
