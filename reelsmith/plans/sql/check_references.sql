WITH r AS {{rows_with_pending}}, ends AS (
    SELECT table_name, unnest(['movie', table_name[7:]]) AS parent, unnest([movie_id, entity_id]) AS id
    FROM r WHERE table_name IN ('movie_genre', 'movie_director', 'movie_actor')
)
SELECT table_name, parent || '_id' AS column_name, id AS missing_id, count(*) AS link_count
FROM ends
WHERE id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM r WHERE r.table_name = parent AND if(r.table_name = 'movie', movie_id, entity_id) = id
)
GROUP BY ALL
