WITH RECURSIVE roles AS MATERIALIZED {{roles}}, scores (step, actor_id, score, share) AS (
    SELECT 0, actor_id, 1 / count(*) OVER (), 1 / count(*) OVER () FROM roles GROUP BY actor_id
    UNION ALL
    SELECT step + 1, actor_id, 0.15 * share + 0.85 * sum(total / actors), share
    FROM (SELECT step, share, movie_id, sum(score / movies) AS total FROM scores JOIN roles USING (actor_id) GROUP BY ALL)
    JOIN roles USING (movie_id)
    WHERE step < 20
    GROUP BY step, share, actor_id
)
SELECT actor_id, name, score FROM scores JOIN actor USING (actor_id) WHERE step = 20
