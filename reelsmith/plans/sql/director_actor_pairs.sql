WITH l AS {{valid_links}}
SELECT d.entity_id AS director_id, a.entity_id AS actor_id, d.name AS director_name, a.name AS actor_name,
       count(*) AS movie_count,
       min(year_start) FILTER (year_start > 0) AS first_year, max(year_start) FILTER (year_start > 0) AS last_year,
       sum(gross)::DECIMAL(24, 2) AS total_gross
FROM l d
JOIN l a USING (movie_id)
JOIN movie USING (movie_id)
WHERE d.kind = 'director' AND a.kind = 'actor'
GROUP BY ALL
HAVING count(*) >= 2
