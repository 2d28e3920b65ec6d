SELECT src_seq, title, year_start, year_end, director, stars, votes, runtime, gross
FROM {{texts}}
JOIN {{parse_year_ranges}} USING (src_seq)
JOIN {{credits_by_either_label}} USING (src_seq)
JOIN {{numbers}} USING (src_seq)
WHERE NOT repaired
