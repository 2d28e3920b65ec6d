WITH r AS {{rows_with_pending}}, held (table_name, key_name, first_value, second_value) AS (
    SELECT table_name, 'primary', movie_id, NULL FROM r WHERE table_name = 'movie'
    UNION ALL SELECT table_name, 'primary', entity_id, NULL FROM r WHERE table_name IN ('genre', 'director', 'actor')
    UNION ALL SELECT table_name, 'name', name, NULL FROM r WHERE table_name IN ('genre', 'director', 'actor')
    UNION ALL SELECT table_name, 'primary', movie_id, entity_id FROM r
    WHERE table_name IN ('movie_genre', 'movie_director', 'movie_actor') AND entity_id IS NOT NULL
)
SELECT *, count(*) AS row_count FROM held WHERE first_value IS NOT NULL GROUP BY ALL HAVING count(*) > 1
