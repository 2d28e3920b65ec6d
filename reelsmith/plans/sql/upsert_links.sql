WITH merged AS MATERIALIZED {{merged_movies}}, names AS (
    SELECT merged.*, kind, name, true AS is_new FROM merged JOIN {{fed_links}} USING (movie_key)
    UNION ALL
    SELECT merged.*, kind, name, false FROM merged JOIN {{valid_links}} ON movie_id = stored_id
)
SELECT kind, stored_id, title, year_start, name, bool_and(is_new) AS is_new FROM names GROUP BY ALL
