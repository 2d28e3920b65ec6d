WITH people AS {{people}}, neighbours AS (
    SELECT a.movie_id, b.movie_id AS similar_id, count(*) AS shared_people,
           count(*) / (a.size + b.size - count(*)) AS similarity
    FROM people a
    JOIN people b USING (person)
    WHERE a.movie_id <> b.movie_id
    GROUP BY a.movie_id, b.movie_id, a.size, b.size
    HAVING count(*) >= 3
)
SELECT movie_id, (row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, similar_id))::INTEGER AS place,
       similar_id, shared_people, similarity
FROM neighbours
QUALIFY place <= 5
