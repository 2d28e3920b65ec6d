SELECT movie_key, first(title ORDER BY src_seq) AS title, year_start, first(year_end ORDER BY src_seq) AS year_end,
       last(rating ORDER BY src_seq) AS rating, last(gross ORDER BY src_seq) AS gross,
       last(runtime_min ORDER BY src_seq) AS runtime_min
FROM {{accepted_rows}}
GROUP BY movie_key, year_start
