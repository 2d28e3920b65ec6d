WITH names AS (
    SELECT unnest(['movies', 'year_text', 'genre', 'rating', 'one_line', 'stars', 'votes', 'runtime', 'gross']) AS column_name
), counted AS (
    SELECT column_name, value, count(*) AS cells
    FROM movie_feed UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (movies, year_text, genre, rating, one_line, stars, votes, runtime, gross)
    )
    GROUP BY ALL
)
SELECT column_name, coalesce(sum(cells), 0)::BIGINT AS row_count,
       coalesce(sum(cells) FILTER (value IS NULL), 0)::BIGINT AS null_count,
       coalesce(sum(cells) FILTER (regexp_full_match(value, '[\s\x0b\x1c-\x1f\x85\p{Z}]*')), 0)::BIGINT AS blank_count,
       count(value) AS distinct_count, max(length(value))::INTEGER AS max_length,
       first(value ORDER BY cells DESC, value) FILTER (value IS NOT NULL) AS top_value,
       coalesce(max(cells) FILTER (value IS NOT NULL), 0) AS top_count
FROM names
LEFT JOIN counted USING (column_name)
GROUP BY column_name
