WITH compared AS (
    SELECT movie_id, if(isnan(movie.rating), NULL, movie.rating) AS old_rating, fed.rating AS new_rating,
           movie.gross AS old_gross, fed.gross AS new_gross,
           movie.runtime_min AS old_runtime, fed.runtime_min AS new_runtime
    FROM {{matched_movies}} fed
    JOIN movie ON movie_id = stored_id
)
SELECT *, coalesce((old_rating IS NOT NULL AND new_rating IS NULL) OR (old_gross <> 0 AND new_gross = 0)
                   OR (old_runtime <> 0 AND new_runtime = 0), false) AS loses_value
FROM compared
WHERE old_rating IS DISTINCT FROM new_rating OR old_gross IS DISTINCT FROM new_gross
   OR old_runtime IS DISTINCT FROM new_runtime
