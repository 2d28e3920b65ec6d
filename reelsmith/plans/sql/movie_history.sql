WITH flagged AS (
    SELECT * REPLACE (first(title) OVER w AS title),
           lag((rating, gross, runtime_min)) OVER w IS DISTINCT FROM (rating, gross, runtime_min) AS starts
    FROM {{accepted_rows}}
    WINDOW w AS (PARTITION BY movie_key ORDER BY src_seq)
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY movie_key ORDER BY src_seq) AS version_no FROM flagged
)
SELECT min(src_seq) AS from_seq, title, year_start, version_no,
       lead(min(src_seq)) OVER (PARTITION BY movie_key ORDER BY version_no) AS to_seq,
       count(*) AS row_count, rating, gross, runtime_min
FROM numbered
GROUP BY movie_key, title, year_start, version_no, rating, gross, runtime_min
