WITH required (table_name, column_name) AS (
    VALUES ('movie', 'movie_id'), ('movie', 'title'),
           ('genre', 'genre_id'), ('genre', 'name'), ('movie_genre', 'movie_id'), ('movie_genre', 'genre_id'),
           ('actor', 'actor_id'), ('actor', 'name'), ('movie_actor', 'movie_id'), ('movie_actor', 'actor_id'),
           ('director', 'director_id'), ('director', 'name'),
           ('movie_director', 'movie_id'), ('movie_director', 'director_id')
)
SELECT required.table_name, column_name, count(r.table_name) AS row_count,
       count(r.table_name) - count(
           CASE column_name WHEN 'movie_id' THEN movie_id WHEN 'title' THEN title WHEN 'name' THEN name ELSE entity_id END
       ) AS null_count
FROM required
LEFT JOIN {{rows_with_pending}} r ON r.table_name = required.table_name
GROUP BY required.table_name, column_name
