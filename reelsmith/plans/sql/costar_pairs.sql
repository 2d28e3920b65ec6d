WITH roles AS {{roles}}
SELECT a.actor_id AS first_id, b.actor_id AS second_id, count(*) AS shared_movies,
       count(*) / (a.movies + b.movies - count(*)) AS overlap
FROM roles a
JOIN roles b USING (movie_id)
WHERE a.actor_id < b.actor_id
GROUP BY a.actor_id, b.actor_id, a.movies, b.movies
HAVING count(*) >= 2
