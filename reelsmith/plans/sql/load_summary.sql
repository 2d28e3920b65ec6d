WITH accepted AS (
    SELECT src_seq, src_seq = min(src_seq) OVER (PARTITION BY movie_key) AS is_first FROM {{accepted_rows}}
)
SELECT delivered_at, count(is_first) AS successful, count(*) - count(is_first) AS errors,
       count(*) FILTER (is_first) AS inserted, count(*) FILTER (NOT is_first) AS updated
FROM movie_feed
LEFT JOIN accepted USING (src_seq)
GROUP BY delivered_at
