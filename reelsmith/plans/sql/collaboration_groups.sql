WITH RECURSIVE people AS MATERIALIZED {{people}}, labels (movie_id, group_id) USING KEY (movie_id) AS (
    SELECT movie_id, movie_id FROM movie
    UNION ALL
    SELECT b.movie_id, min(labels.group_id)
    FROM labels
    JOIN people a USING (movie_id)
    JOIN people b USING (person)
    JOIN recurring.labels known ON known.movie_id = b.movie_id
    WHERE labels.group_id < known.group_id
    GROUP BY b.movie_id
)
SELECT movie_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM labels
