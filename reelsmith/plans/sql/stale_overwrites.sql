SELECT max(src_seq) AS winning_seq, first(title ORDER BY src_seq) AS title, year_start,
       last(src_seq ORDER BY captured_at NULLS FIRST, src_seq) AS freshest_seq,
       last(captured_at ORDER BY src_seq) AS winning_at, max(captured_at) AS freshest_at
FROM {{accepted_rows}}
JOIN (SELECT src_seq, captured_at FROM movie_feed) USING (src_seq)
GROUP BY movie_key, year_start
HAVING winning_at < freshest_at
