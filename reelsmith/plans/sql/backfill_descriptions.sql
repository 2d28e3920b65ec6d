SELECT movie_id, coalesce(movie.description, nullif(nullif(synopsis, ''), 'nan')) AS description,
       CASE WHEN movie.description IS NOT NULL THEN 'stored'
            WHEN synopsis NOT IN ('', 'nan') THEN 'snapshot' ELSE 'none' END AS origin
FROM movie
JOIN {{snapshot_fields}} USING (movie_id)
