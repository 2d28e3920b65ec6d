WITH RECURSIVE roles AS MATERIALIZED {{roles}}, reached (actor_id, distance) USING KEY (actor_id) AS (
    SELECT actor_id, 0 FROM actor WHERE lower(name) = 'marwen quillory'
    UNION ALL
    SELECT DISTINCT b.actor_id, distance + 1
    FROM reached
    JOIN roles a USING (actor_id)
    JOIN roles b USING (movie_id)
    WHERE b.actor_id NOT IN (SELECT actor_id FROM recurring.reached)
)
SELECT actor_id, name, distance FROM actor LEFT JOIN reached USING (actor_id)
