WITH fed AS MATERIALIZED {{fed_movies}}, fed_links AS MATERIALIZED {{fed_links}},
movies AS (
    SELECT true AS is_stored, title, year_start, year_end, if(isnan(rating), NULL, rating) AS rating, gross, runtime_min
    FROM movie
    UNION ALL
    SELECT false, title, year_start, year_end, rating, gross, runtime_min FROM fed
),
entries (is_stored, table_name, title_key, year_start, name) AS (
    SELECT is_stored, 'movie', lower(title), year_start, NULL FROM movies
    UNION ALL SELECT true, kind, NULL, NULL, name FROM {{entities}}
    UNION ALL SELECT DISTINCT false, kind, NULL, NULL, name FROM fed_links
    UNION ALL SELECT false, 'movie_' || kind, lower(title), year_start, name FROM fed JOIN fed_links USING (movie_key)
    UNION ALL
    SELECT true, 'movie_' || kind, lower(title), year_start, name
    FROM (SELECT DISTINCT * FROM {{valid_links}}) JOIN movie USING (movie_id)
),
counts AS (
    SELECT table_name, title_key, year_start, name,
           count(*) FILTER (is_stored) AS stored_rows, count(*) FILTER (NOT is_stored) AS loaded_rows
    FROM entries GROUP BY ALL
)
SELECT table_name, title_key, year_start, name,
       CASE WHEN loaded_rows = 0 THEN 'only_stored' WHEN stored_rows = 0 THEN 'only_loaded' ELSE 'count' END AS difference,
       stored_rows, loaded_rows, []::VARCHAR[] AS changed_fields
FROM counts WHERE stored_rows != loaded_rows
UNION ALL
SELECT table_name, title_key, c.year_start, name, 'values', stored_rows, loaded_rows,
       if(s.title IS DISTINCT FROM l.title, ['title'], [])
       || if(s.year_end IS DISTINCT FROM l.year_end, ['year_end'], [])
       || if(s.rating IS DISTINCT FROM l.rating, ['rating'], [])
       || if(s.gross IS DISTINCT FROM l.gross, ['gross'], [])
       || if(s.runtime_min IS DISTINCT FROM l.runtime_min, ['runtime_min'], []) AS changed
FROM counts c
JOIN movies s ON s.is_stored AND lower(s.title) = title_key AND s.year_start = c.year_start
JOIN movies l ON NOT l.is_stored AND lower(l.title) = title_key AND l.year_start = c.year_start
WHERE table_name = 'movie' AND stored_rows = 1 AND loaded_rows = 1 AND len(changed) > 0
