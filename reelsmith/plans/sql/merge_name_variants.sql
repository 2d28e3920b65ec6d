WITH l AS {{links}}, counted AS (
    SELECT kind, entity_id, name, lower(name) AS folded, count(movie_id) AS links
    FROM {{entities}} LEFT JOIN l USING (kind, entity_id)
    GROUP BY ALL
), reach AS (
    SELECT kind, folded, count(DISTINCT movie_id) AS movie_count
    FROM counted LEFT JOIN l USING (kind, entity_id)
    GROUP BY ALL
)
SELECT kind, entity_id, name, first(entity_id) OVER w AS kept_id, first(name) OVER w AS kept_name, movie_count
FROM counted
JOIN reach USING (kind, folded)
WINDOW w AS (PARTITION BY kind, folded ORDER BY links DESC, name)
