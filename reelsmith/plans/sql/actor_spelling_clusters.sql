WITH RECURSIVE spelled AS (
    SELECT actor_id, lower(name) AS folded FROM actor
), patterns AS (
    -- A pattern has a gap where a character is replaced, or where one could be inserted.
    SELECT *, unnest([[left(folded, i), substr(folded, i + 2)] FOR i IN range(length(folded))]
                     || [[left(folded, i), substr(folded, i + 1)] FOR i IN range(length(folded) + 1)]) AS pattern
    FROM spelled
), alike AS MATERIALIZED (
    SELECT DISTINCT a.actor_id AS one, b.actor_id AS other
    FROM patterns a JOIN patterns b USING (pattern)
    WHERE a.actor_id <> b.actor_id
), reached (actor_id, origin) AS (
    SELECT one, one FROM alike
    UNION
    SELECT other, origin FROM reached JOIN alike ON one = actor_id WHERE origin < other
)
SELECT actor_id, name, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached
JOIN actor USING (actor_id)
GROUP BY actor_id, name
