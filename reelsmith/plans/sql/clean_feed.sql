SELECT src_seq, title, coalesce(year_start, 0) AS year_start, coalesce(year_end, 0) AS year_end,
       genre, synopsis, director, stars, rating, votes, runtime, gross
FROM {{texts}}
JOIN {{parse_year_ranges}} USING (src_seq)
JOIN {{split_credits}} USING (src_seq)
JOIN {{repair_numbers}} USING (src_seq)
