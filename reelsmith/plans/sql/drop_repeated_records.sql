SELECT min(src_seq) AS src_seq, title, year_start, count(*) AS copy_count
FROM {{clean_feed}}
GROUP BY title, year_start, year_end, genre, synopsis, director, stars, rating, votes, runtime, gross
