WITH cells AS (
    SELECT unnest(['year_text', 'rating', 'votes', 'runtime', 'gross']) AS column_name,
           unnest([f.year_text, f.rating, f.votes, f.runtime, f.gross]) AS cell,
           unnest([year_start, n.rating, n.votes, n.runtime, n.gross]) AS value
    FROM movie_feed f
    JOIN {{parse_year_ranges}} USING (src_seq)
    JOIN {{numbers}} n USING (src_seq)
    WHERE NOT repaired
), lost AS (
    SELECT *, regexp_replace(cell, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS stripped
    FROM cells
    WHERE value IS NULL
)
SELECT column_name, regexp_replace(regexp_replace(stripped, '[0-9]+', '9', 'g'), '\pL+', 'a', 'g') AS shape,
       count(*) AS cell_count, min(cell) AS example
FROM lost
WHERE stripped <> ''
GROUP BY ALL
