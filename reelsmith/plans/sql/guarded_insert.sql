WITH shaped AS (
    SELECT *, CASE WHEN table_name = 'movie' THEN 'movie'
                   WHEN table_name IN ('genre', 'director', 'actor') THEN 'entity'
                   WHEN table_name IN ('movie_genre', 'movie_director', 'movie_actor') THEN 'link' END AS shape
    FROM {{rows_with_pending}}
), complete AS (
    SELECT *, CASE shape
        WHEN 'movie' THEN row_number() OVER (PARTITION BY table_name, movie_id ORDER BY insert_no NULLS FIRST)
        WHEN 'link' THEN row_number() OVER (PARTITION BY table_name, movie_id, entity_id ORDER BY insert_no NULLS FIRST)
        ELSE greatest(row_number() OVER (PARTITION BY table_name, entity_id ORDER BY insert_no NULLS FIRST),
                      row_number() OVER (PARTITION BY table_name, name ORDER BY insert_no NULLS FIRST))
        END = 1 AS is_first
    FROM shaped
    WHERE CASE shape WHEN 'movie' THEN movie_id || title WHEN 'entity' THEN entity_id || name
                     WHEN 'link' THEN movie_id || entity_id END IS NOT NULL
), parents AS (
    SELECT table_name || ':' || if(shape = 'movie', movie_id, entity_id) AS parent FROM complete WHERE is_first
)
SELECT insert_no, p.table_name AS target_table,
       CASE WHEN p.shape IS NULL THEN 'unknown_table'
            WHEN is_first IS NULL THEN 'null_value'
            WHEN NOT is_first THEN 'duplicate'
            WHEN p.shape = 'link' AND ('movie:' || p.movie_id NOT IN (FROM parents)
                 OR p.table_name[7:] || ':' || p.entity_id NOT IN (FROM parents)) THEN 'dangling'
            ELSE 'accepted' END AS status
FROM shaped p
LEFT JOIN complete USING (insert_no)
WHERE insert_no IS NOT NULL
