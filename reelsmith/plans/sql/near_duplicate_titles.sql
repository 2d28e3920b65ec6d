WITH spelled AS (
    SELECT movie_id, title, year_start, lower(title) AS folded FROM movie WHERE year_start > 0
), patterns AS (
    -- A pattern has a gap where a character is replaced, or where one could be inserted.
    SELECT *, unnest([[left(folded, i), substr(folded, i + 2)] FOR i IN range(length(folded))]
                     || [[left(folded, i), substr(folded, i + 1)] FOR i IN range(length(folded) + 1)]) AS pattern
    FROM spelled
)
SELECT DISTINCT a.movie_id AS first_id, b.movie_id AS second_id,
       a.title AS first_title, b.title AS second_title, year_start
FROM patterns a
JOIN patterns b USING (year_start, pattern)
WHERE a.movie_id < b.movie_id AND a.folded <> b.folded
